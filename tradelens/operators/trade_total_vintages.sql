-- Export totals from the store as it stood at the end of each calendar year.
WITH moments AS (
  SELECT year(reported_at) AS k FROM trade_flows UNION SELECT year(received_at) FROM trade_revisions
), years AS (SELECT unnest(range(min(k), max(k) + 1)) AS k FROM moments),
winners AS (
  SELECT k, r.*, row_number() OVER (PARTITION BY k, year, exporter_name, importer_name, sitc2_code
                                    ORDER BY revised_at DESC, revision_id DESC) AS place
  FROM years JOIN trade_revisions r ON year(received_at) <= k
), store AS (
  SELECT k, exporter_name, year, value FROM years JOIN trade_flows f ON year(reported_at) <= k
  WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.k = years.k AND w.year = f.year AND w.sitc2_code = f.sitc2_code
                      AND w.exporter_name = f.exporter_name AND w.importer_name = f.importer_name)
  UNION ALL
  SELECT k, exporter_name, year, value FROM winners WHERE place = 1 AND lower(trim(action)) = 'upsert'
)
SELECT k AS known_by, exporter_name AS exporter, year, SUM(value)::BIGINT AS total, COUNT(*) AS flows
FROM store GROUP BY ALL
