-- The trade table in the analysis schema: one row per stored row.
SELECT year, exporter_id, exporter_name, importer_id, importer_name,
       sitc2_code AS product_code, product_name, value, reported_at
FROM trade_flows
