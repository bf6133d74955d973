-- Every importer's basket of product-name shares above a floor.
WITH r AS (SELECT * FROM trade_flows WHERE year = $year),
t AS (SELECT importer_name, sum(value) AS t FROM r GROUP BY importer_name),
g AS (SELECT importer_name, product_name, min(sitc2_code) AS product_code, sum(value) AS s
      FROM r GROUP BY importer_name, product_name)
SELECT g.importer_name AS importer, product_name, product_code,
       round(CAST(s AS DOUBLE) / NULLIF(t.t, 0), 5) AS share
FROM g JOIN t ON g.importer_name = t.importer_name
WHERE round(CAST(s AS DOUBLE) / NULLIF(t.t, 0), 5) > $min_share
