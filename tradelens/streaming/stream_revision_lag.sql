-- Published flows and the corrections made within 365 days after them.
SELECT r.revision_id, r.year, r.exporter_name AS exporter, r.importer_name AS importer, r.sitc2_code AS product_code,
  f.reported_at, r.revised_at, ((epoch_us(r.revised_at) - epoch_us(f.reported_at)) // 86400000000)::INTEGER AS lag_days
FROM trade_flows f JOIN trade_revisions r USING (year, exporter_name, importer_name, sitc2_code)
WHERE r.revised_at BETWEEN f.reported_at AND f.reported_at + INTERVAL 8760 HOUR
