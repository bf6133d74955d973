-- Every exporter's basket of product-name shares above a floor.

WITH r AS (SELECT * FROM trade_flows WHERE year = $year),
t AS (SELECT exporter_name, sum(value) AS t FROM r GROUP BY exporter_name),
g AS (SELECT exporter_name, product_name, min(sitc2_code) AS product_code, sum(value) AS s
      FROM r GROUP BY exporter_name, product_name),
sh AS (SELECT g.exporter_name, product_name, product_code,
              round(CAST(s AS DOUBLE) / NULLIF(t.t, 0), 5) AS share
       FROM g JOIN t ON g.exporter_name = t.exporter_name)

SELECT exporter_name AS exporter, product_name, product_code, share
FROM sh
WHERE share > $min_share
