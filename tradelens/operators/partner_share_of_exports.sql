-- Each buyer's total and its share of the country's exports.
WITH r AS (SELECT * FROM trade_flows WHERE year = $year AND exporter_name = $country),
t AS (SELECT importer_name AS partner, sum(value) AS total FROM r GROUP BY importer_name)
SELECT partner, CAST(total AS BIGINT) AS total,
       round(CAST(total AS DOUBLE) / NULLIF((SELECT sum(value) FROM r), 0), 5) AS share
FROM t
