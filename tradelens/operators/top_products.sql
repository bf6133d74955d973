-- The k largest products of one country as a percentage of all its exports.
WITH r AS (SELECT * FROM trade_flows WHERE year = $year AND exporter_name = $country),
g AS (SELECT product_name, min(sitc2_code) AS product_code,
             round(100 * round(CAST(sum(value) AS DOUBLE)
                               / NULLIF((SELECT sum(value) FROM r), 0), 5), 3) AS share_pct
      FROM r GROUP BY product_name)
SELECT product_name, product_code, share_pct
FROM g
WHERE product_name IS NOT NULL AND product_name NOT IN ($exclude)
ORDER BY share_pct DESC NULLS LAST, product_name
LIMIT $k
