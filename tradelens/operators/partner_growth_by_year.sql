-- Exports of every exporter-importer pair per year beside the year before.
WITH y AS (SELECT exporter_name AS exporter, importer_name AS importer, year, sum(value) AS exports
           FROM trade_flows GROUP BY exporter_name, importer_name, year)
SELECT a.exporter, a.importer, a.year, CAST(a.exports AS BIGINT) AS exports,
       CAST(b.exports AS BIGINT) AS previous,
       round(CASE WHEN b.exports > 0 THEN CAST(a.exports AS DOUBLE) / b.exports - 1 END, 6) AS growth
FROM y a LEFT JOIN y b ON a.exporter = b.exporter AND a.importer = b.importer AND b.year = a.year - 1
