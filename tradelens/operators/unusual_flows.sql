-- Flows over 3.5 robust standard deviations from their product's median value, on a log scale.
WITH sized AS (
  SELECT *, log10(value) AS x FROM trade_flows WHERE value > 0 AND sitc2_code IS NOT NULL
), centred AS (
  SELECT *, x - median(x) OVER (PARTITION BY sitc2_code) AS away FROM sized
), spread AS (
  SELECT sitc2_code, median(abs(away)) AS s FROM centred GROUP BY sitc2_code
)
SELECT year, exporter_name AS exporter, importer_name AS importer, sitc2_code AS product_code, value, reported_at,
       0.6745 * away / s AS score
FROM centred JOIN spread USING (sitc2_code)
WHERE s > 0 AND abs(0.6745 * away / s) > 3.5
