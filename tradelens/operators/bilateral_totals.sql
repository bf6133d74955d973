-- Total value and row count of every exporter-importer pair.
SELECT exporter_name AS exporter, importer_name AS importer,
       CAST(sum(value) AS BIGINT) AS total, CAST(count(*) AS BIGINT) AS flows
FROM trade_flows
WHERE year = $year
GROUP BY exporter_name, importer_name
