-- For each participating country and product, how close the product lies to the country's advantages.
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
               CROSS JOIN w),
m AS (SELECT exporter AS country, product_code FROM rm WHERE rca >= 1),
k AS (SELECT product_code, count(*) AS k FROM m GROUP BY product_code),
s AS (SELECT a.product_code AS p, b.product_code AS q, count(*) AS shared
      FROM m a JOIN m b ON a.country = b.country AND a.product_code <> b.product_code
      GROUP BY a.product_code, b.product_code),
phi AS (SELECT p, q, CAST(shared AS DOUBLE) / greatest(kp.k, kq.k) AS w
        FROM s JOIN k kp ON kp.product_code = s.p JOIN k kq ON kq.product_code = s.q),
den AS (SELECT p, sum(w) AS den FROM phi GROUP BY p),
num AS (SELECT m.country, phi.p, sum(phi.w) AS num
        FROM m JOIN phi ON phi.q = m.product_code GROUP BY m.country, phi.p),
grid AS (SELECT c.country, d.product_code AS p
         FROM (SELECT DISTINCT country FROM m) c CROSS JOIN (SELECT DISTINCT product_code FROM m) d)
SELECT grid.country, grid.p AS product_code, m.country IS NOT NULL AS exported,
       CASE WHEN den.den > 0 THEN coalesce(num.num, 0) / den.den END AS density
FROM grid
LEFT JOIN num ON num.country = grid.country AND num.p = grid.p
LEFT JOIN den ON den.p = grid.p
LEFT JOIN m ON m.country = grid.country AND m.product_code = grid.p
