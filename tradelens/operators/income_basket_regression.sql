-- Least squares of ln(median income) on the commodity and industrial shares.
WITH 
inc AS (SELECT entity, round(min(median_income), 2) AS m FROM daily_income WHERE year = $year GROUP BY entity),
c AS (SELECT exporter_name AS country,
            round(CAST(sum(CASE WHEN sitc2_code LIKE '7%' OR sitc2_code LIKE '8%' THEN value END) AS DOUBLE) / NULLIF(sum(value), 0), 3) AS share,
            count(CASE WHEN sitc2_code LIKE '7%' OR sitc2_code LIKE '8%' THEN 1 END) AS n
     FROM trade_flows WHERE year = $year GROUP BY exporter_name),
i AS (SELECT exporter_name AS country,
            round(CAST(sum(CASE WHEN sitc2_code LIKE '1%' OR sitc2_code LIKE '2%' OR sitc2_code LIKE '4%' THEN value END) AS DOUBLE) / NULLIF(sum(value), 0), 3) AS share,
            count(CASE WHEN sitc2_code LIKE '1%' OR sitc2_code LIKE '2%' OR sitc2_code LIKE '4%' THEN 1 END) AS n
     FROM trade_flows WHERE year = $year GROUP BY exporter_name),
tr AS (SELECT c.share AS x1, i.share AS x2, ln(inc.m) AS y
       FROM c JOIN i ON c.country = i.country JOIN inc ON inc.entity = c.country
       WHERE c.n > 0 AND i.n > 0 AND c.share IS NOT NULL AND i.share IS NOT NULL AND inc.m > 0),
s AS (SELECT count(*) AS n, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my,
             var_pop(x1) AS s11, var_pop(x2) AS s22, covar_pop(x1, x2) AS s12,
             covar_pop(x1, y) AS s1y, covar_pop(x2, y) AS s2y FROM tr),
f AS (SELECT n, m1, m2, my,
             CASE WHEN n >= 3 AND s11 > 0 AND s22 > 0 AND s11 * s22 - s12 * s12 > 1e-12 * s11 * s22
                  THEN (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) END AS b,
             CASE WHEN n >= 3 AND s11 > 0 AND s22 > 0 AND s11 * s22 - s12 * s12 > 1e-12 * s11 * s22
                  THEN (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) END AS c
      FROM s),
coef AS (SELECT CAST(n AS BIGINT) AS countries, my - b * m1 - c * m2 AS a, b, c FROM f)

SELECT 'intercept' AS term, a AS coefficient, countries FROM coef
UNION ALL SELECT 'commodity_share', b, countries FROM coef
UNION ALL SELECT 'industrial_share', c, countries FROM coef
