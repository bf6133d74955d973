-- Each exporter's yearly exports beside the year before, with the growth rate.
WITH y AS (SELECT exporter_name AS exporter, year, sum(value) AS exports
           FROM trade_flows GROUP BY exporter_name, year)
SELECT a.exporter, a.year, CAST(a.exports AS BIGINT) AS exports, CAST(b.exports AS BIGINT) AS previous,
       round(CASE WHEN b.exports > 0 THEN CAST(a.exports AS DOUBLE) / b.exports - 1 END, 6) AS growth
FROM y a LEFT JOIN y b ON a.exporter = b.exporter AND b.year = a.year - 1
