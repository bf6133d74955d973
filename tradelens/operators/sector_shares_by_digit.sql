-- Each exporter's share of exports by the first character of the product code.
WITH g AS (SELECT exporter_name AS exporter, substr(sitc2_code, 1, 1) AS code_prefix, sum(value) AS s
           FROM trade_flows WHERE year = $year GROUP BY exporter_name, substr(sitc2_code, 1, 1)),
t AS (SELECT exporter, sum(s) AS t FROM g GROUP BY exporter)
SELECT g.exporter, code_prefix, round(CAST(s AS DOUBLE) / NULLIF(t, 0), 3) AS share
FROM g JOIN t ON g.exporter = t.exporter
WHERE code_prefix IS NOT NULL
