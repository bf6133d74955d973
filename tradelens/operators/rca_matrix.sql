-- RCA of every exporter in every product code it exports.
WITH 
ep AS (SELECT exporter_name AS exporter, sitc2_code AS product_code, sum(value) AS v
       FROM trade_flows WHERE year = $year GROUP BY exporter_name, sitc2_code),
e AS (SELECT exporter, sum(v) AS xe FROM ep GROUP BY exporter),
p AS (SELECT product_code, sum(v) AS xp FROM ep WHERE product_code IS NOT NULL GROUP BY product_code),
w AS (SELECT sum(v) AS x FROM ep),
rm AS (SELECT ep.exporter, ep.product_code, v,
              (CAST(v AS DOUBLE) / NULLIF(xe, 0)) / NULLIF(CAST(xp AS DOUBLE) / NULLIF(x, 0), 0) AS rca
       FROM ep JOIN e ON ep.exporter = e.exporter
               JOIN p ON ep.product_code = p.product_code
               CROSS JOIN w)

SELECT exporter, product_code, CAST(v AS BIGINT) AS export_value, rca
FROM rm
