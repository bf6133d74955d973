-- The largest supplier, the concentration and the alternatives of every import.
WITH flows AS (
  SELECT * FROM trade_flows
  WHERE year = $year AND value > 0 AND sitc2_code IS NOT NULL AND exporter_name <> importer_name
), sold AS (
  SELECT importer_name, sitc2_code, exporter_name, SUM(value)::BIGINT AS v FROM flows GROUP BY ALL
), shares AS (
  SELECT *, v / SUM(v) OVER (PARTITION BY importer_name, sitc2_code) AS share,
    row_number() OVER (PARTITION BY importer_name, sitc2_code ORDER BY v DESC, exporter_name) AS place
  FROM sold
)
SELECT importer_name AS importer, sitc2_code AS product_code, SUM(v)::BIGINT AS total, COUNT(*) AS suppliers,
  MAX(exporter_name) FILTER (place = 1) AS top_supplier, MAX(share) AS top_share, SUM(share * share) AS concentration,
  (SELECT COUNT(DISTINCT f.exporter_name) FROM flows f
   WHERE f.sitc2_code = s.sitc2_code AND f.exporter_name <> s.importer_name)
  - COUNT(*) AS alternatives
FROM shares s GROUP BY importer_name, sitc2_code
