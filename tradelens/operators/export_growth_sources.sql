-- Constant market share analysis of each country's exports between two years.
WITH cells AS (
  SELECT exporter_name AS exporter, coalesce(sitc2_code, '(none)') AS p, importer_name AS i,
    coalesce(SUM(value) FILTER (year = $year_before), 0)::DOUBLE AS v1, coalesce(SUM(value) FILTER (year = $year), 0)::DOUBLE AS v2
  FROM trade_flows WHERE year IN ($year_before, $year) GROUP BY ALL
), sums AS (
  SELECT *, SUM(v1) OVER () AS w1, SUM(v2) OVER () AS w2,
    SUM(v1) OVER (PARTITION BY p) AS p1, SUM(v2) OVER (PARTITION BY p) AS p2,
    SUM(v1) OVER (PARTITION BY p, i) AS m1, SUM(v2) OVER (PARTITION BY p, i) AS m2
  FROM cells
), rates AS (
  SELECT *, CASE WHEN w1 = 0 THEN 0 ELSE w2 / w1 - 1 END AS g, CASE WHEN p1 = 0 THEN 0 ELSE p2 / p1 - 1 END AS gp,
    CASE WHEN m1 = 0 THEN 0 ELSE m2 / m1 - 1 END AS gm
  FROM sums
)
SELECT exporter, SUM(v2 - v1)::BIGINT AS change, round(SUM(v1 * g), 2) AS world_effect,
  round(SUM(v1 * (gp - g)), 2) AS product_effect, round(SUM(v1 * (gm - gp)), 2) AS market_effect,
  round(SUM(v2 - v1 - v1 * gm), 2) AS competitive_effect
FROM rates GROUP BY exporter
