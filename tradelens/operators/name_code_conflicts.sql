-- Names with several ids, ids with several names, product names with several codes.
WITH pairs AS (
    SELECT 'country_name' AS kind, exporter_name AS value, exporter_id AS variant FROM trade_flows
    UNION ALL SELECT 'country_name', importer_name, importer_id FROM trade_flows
    UNION ALL SELECT 'country_id', exporter_id, exporter_name FROM trade_flows
    UNION ALL SELECT 'country_id', importer_id, importer_name FROM trade_flows
    UNION ALL SELECT 'product_name', product_name, sitc2_code FROM trade_flows)
SELECT kind, value, list_sort(list(DISTINCT variant)) AS variants, CAST(count(*) AS BIGINT) AS rows
FROM pairs
WHERE value IS NOT NULL AND variant IS NOT NULL
GROUP BY kind, value
HAVING count(DISTINCT variant) >= 2
