-- Pearson correlation of sector share and median income across countries.
WITH 
commodity AS (
    SELECT round(CAST(s AS DOUBLE) / NULLIF(t, 0), 3) AS x, round(m, 2) AS y
    FROM (SELECT exporter_name AS country, sum(value) AS t,
                 sum(CASE WHEN sitc2_code LIKE '7%' OR sitc2_code LIKE '8%' THEN value END) AS s,
                 count(CASE WHEN sitc2_code LIKE '7%' OR sitc2_code LIKE '8%' THEN 1 END) AS n
          FROM trade_flows WHERE year = $year GROUP BY exporter_name) per
    JOIN (SELECT entity, min(median_income) AS m FROM daily_income WHERE year = $year GROUP BY entity) inc
      ON inc.entity = per.country
    WHERE n > 0),

industrial AS (
    SELECT round(CAST(s AS DOUBLE) / NULLIF(t, 0), 3) AS x, round(m, 2) AS y
    FROM (SELECT exporter_name AS country, sum(value) AS t,
                 sum(CASE WHEN sitc2_code LIKE '1%' OR sitc2_code LIKE '2%' OR sitc2_code LIKE '4%' THEN value END) AS s,
                 count(CASE WHEN sitc2_code LIKE '1%' OR sitc2_code LIKE '2%' OR sitc2_code LIKE '4%' THEN 1 END) AS n
          FROM trade_flows WHERE year = $year GROUP BY exporter_name) per
    JOIN (SELECT entity, min(median_income) AS m FROM daily_income WHERE year = $year GROUP BY entity) inc
      ON inc.entity = per.country
    WHERE n > 0)
SELECT 'commodity' AS sector, CAST(count(*) AS BIGINT) AS countries,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM commodity WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL
SELECT 'industrial', CAST(count(*) AS BIGINT),
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END
FROM industrial WHERE x IS NOT NULL AND y IS NOT NULL
