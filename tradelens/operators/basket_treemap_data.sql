-- The export basket with each tile's area among the retained shares.
WITH b AS (
WITH r AS (SELECT * FROM trade_flows WHERE year = $year AND exporter_name = $country),
g AS (SELECT product_name, min(sitc2_code) AS product_code,
             round(CAST(sum(value) AS DOUBLE) / NULLIF((SELECT sum(value) FROM r), 0), 5) AS share
      FROM r GROUP BY product_name)
SELECT product_name, product_code, share
FROM g
WHERE share > $min_share

)
SELECT product_name, product_code, share, round(share / sum(share) OVER (), 6) AS area
FROM b
