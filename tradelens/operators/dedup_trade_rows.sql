-- One row per distinct stored row with its number of copies.
SELECT year, exporter_id, exporter_name, importer_id, importer_name, sitc2_code, product_name,
       value, reported_at, CAST(count(*) AS BIGINT) AS copies
FROM trade_flows
GROUP BY ALL
