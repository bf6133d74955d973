-- Herfindahl index of each exporter's exports over product codes.
WITH g AS (SELECT exporter_name AS exporter, sitc2_code, sum(value) AS s
           FROM trade_flows WHERE year = $year GROUP BY exporter_name, sitc2_code),
t AS (SELECT exporter, sum(s) AS t FROM g GROUP BY exporter)
SELECT g.exporter, CAST(count(s) AS BIGINT) AS products,
       sum((CAST(s AS DOUBLE) / t) * (CAST(s AS DOUBLE) / t)) AS hhi
FROM g JOIN t ON g.exporter = t.exporter
WHERE t > 0
GROUP BY g.exporter
