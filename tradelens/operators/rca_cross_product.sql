-- RCA of a product with the world share of a different baseline product.

WITH per AS (
    SELECT exporter_name AS country,
           sum(CASE WHEN sitc2_code = $product THEN value END) AS xep,
           sum(value) AS xe,
           count(CASE WHEN sitc2_code = $product THEN 1 END) AS n
    FROM trade_flows WHERE year = $year GROUP BY exporter_name),
w AS (SELECT sum(CASE WHEN sitc2_code = $baseline THEN value END) AS xb, sum(value) AS x
      FROM trade_flows WHERE year = $year),
inc AS (SELECT entity, min(median_income) AS m FROM daily_income WHERE year = $year GROUP BY entity)
SELECT country,
       round((CAST(xep AS DOUBLE) / NULLIF(xe, 0)) / NULLIF(CAST(xb AS DOUBLE) / NULLIF(x, 0), 0), 3) AS rca,
       round(m, 2) AS median_income
FROM per CROSS JOIN w JOIN inc ON inc.entity = per.country
WHERE n > 0
ORDER BY rca DESC NULLS LAST, country
