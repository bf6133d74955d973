-- Proximity of every two products sharing an advantaged exporter.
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
m AS (SELECT exporter, product_code FROM rm WHERE rca >= 1),
k AS (SELECT product_code, count(*) AS k FROM m GROUP BY product_code),
s AS (SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS shared
      FROM m a JOIN m b ON a.exporter = b.exporter AND a.product_code < b.product_code
      GROUP BY a.product_code, b.product_code)
SELECT product_a, product_b, CAST(shared AS BIGINT) AS shared,
       CAST(shared AS DOUBLE) / greatest(ka.k, kb.k) AS proximity
FROM s JOIN k ka ON ka.product_code = s.product_a JOIN k kb ON kb.product_code = s.product_b
