-- Number of trade rows with each known data problem.
SELECT 'null_value' AS issue, CAST(count(*) AS BIGINT) AS rows FROM trade_flows WHERE value IS NULL
UNION ALL
SELECT 'zero_value' AS issue, CAST(count(*) AS BIGINT) AS rows FROM trade_flows WHERE value = 0
UNION ALL
SELECT 'negative_value' AS issue, CAST(count(*) AS BIGINT) AS rows FROM trade_flows WHERE value < 0
UNION ALL
SELECT 'null_code' AS issue, CAST(count(*) AS BIGINT) AS rows FROM trade_flows WHERE sitc2_code IS NULL
UNION ALL
SELECT 'unknown_code' AS issue, CAST(count(*) AS BIGINT) AS rows FROM trade_flows WHERE sitc2_code IS NOT NULL AND sitc2_code NOT IN (SELECT sitc2_code FROM sitc_products)
UNION ALL
SELECT 'null_product_name' AS issue, CAST(count(*) AS BIGINT) AS rows FROM trade_flows WHERE product_name IS NULL
UNION ALL
SELECT 'null_exporter_id' AS issue, CAST(count(*) AS BIGINT) AS rows FROM trade_flows WHERE exporter_id IS NULL
UNION ALL
SELECT 'null_importer_id' AS issue, CAST(count(*) AS BIGINT) AS rows FROM trade_flows WHERE importer_id IS NULL
UNION ALL
SELECT 'unknown_country_id' AS issue, CAST(count(*) AS BIGINT) AS rows FROM trade_flows WHERE (exporter_id IS NOT NULL AND lower(exporter_id) NOT IN (SELECT country_id FROM countries)) OR (importer_id IS NOT NULL AND lower(importer_id) NOT IN (SELECT country_id FROM countries))
UNION ALL
SELECT 'self_flow' AS issue, CAST(count(*) AS BIGINT) AS rows FROM trade_flows WHERE exporter_name = importer_name
UNION ALL
SELECT 'repeated_row', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM trade_flows GROUP BY year, exporter_id, exporter_name, importer_id, importer_name, sitc2_code, product_name, value, reported_at)
