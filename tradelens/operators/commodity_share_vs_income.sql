-- Commodity share (codes 7..., 8...) of each country's exports beside its income.

WITH per AS (
    SELECT exporter_name AS country, sum(value) AS t,
           sum(CASE WHEN sitc2_code LIKE '7%' OR sitc2_code LIKE '8%' THEN value END) AS s,
           count(CASE WHEN sitc2_code LIKE '7%' OR sitc2_code LIKE '8%' THEN 1 END) AS n
    FROM trade_flows WHERE year = $year GROUP BY exporter_name),
inc AS (SELECT entity, min(median_income) AS m FROM daily_income WHERE year = $year GROUP BY entity)
SELECT country, round(CAST(s AS DOUBLE) / NULLIF(t, 0), 3) AS commodity_share, round(m, 2) AS median_income
FROM per JOIN inc ON inc.entity = per.country
WHERE n > 0
ORDER BY commodity_share DESC NULLS LAST, country
