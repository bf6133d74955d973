-- Totals per year, exporter and importer over all flow rows.
SELECT year, exporter_name AS exporter, importer_name AS importer,
       CAST(sum(value) AS BIGINT) AS total, CAST(count(*) AS BIGINT) AS flows
FROM trade_flows
GROUP BY year, exporter_name, importer_name
