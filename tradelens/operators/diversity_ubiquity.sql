-- Number of advantaged products per exporter and advantaged exporters per product.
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
,
m AS (SELECT exporter, product_code, CASE WHEN rca >= 1 THEN 1 ELSE 0 END AS m FROM rm),
ex AS (SELECT DISTINCT exporter_name AS exporter FROM trade_flows WHERE year = $year)
SELECT 'country' AS kind, ex.exporter AS entity, CAST(coalesce(sum(m.m), 0) AS BIGINT) AS degree
FROM ex LEFT JOIN m ON m.exporter = ex.exporter
GROUP BY ex.exporter
UNION ALL
SELECT 'product', product_code, CAST(sum(m) AS BIGINT) FROM m GROUP BY product_code
