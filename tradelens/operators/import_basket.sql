-- Product-name shares of one country's imports above a floor.

WITH r AS (SELECT * FROM trade_flows WHERE year = $year AND importer_name = $country),
g AS (SELECT product_name, min(sitc2_code) AS product_code,
             round(CAST(sum(value) AS DOUBLE) / NULLIF((SELECT sum(value) FROM r), 0), 5) AS share
      FROM r GROUP BY product_name)
SELECT product_name, product_code, share
FROM g
WHERE share > $min_share
ORDER BY share DESC, product_name
