-- World exports of each product code, its exporter count and world share.
WITH w AS (SELECT sum(value) AS w FROM trade_flows WHERE year = $year)
SELECT sitc2_code AS product_code, CAST(sum(value) AS BIGINT) AS total,
       CAST(count(DISTINCT exporter_name) AS BIGINT) AS exporters,
       round(CAST(sum(value) AS DOUBLE) / NULLIF((SELECT w FROM w), 0), 6) AS world_share
FROM trade_flows
WHERE year = $year AND sitc2_code IS NOT NULL
GROUP BY sitc2_code
