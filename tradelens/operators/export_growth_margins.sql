-- The change in each country's exports between two years, by the life of its trade links.
WITH links AS (
  SELECT exporter_name, importer_name, sitc2_code, year, SUM(value) AS v
  FROM trade_flows WHERE value IS NOT NULL GROUP BY ALL
), old AS (SELECT * FROM links WHERE year = $year_before),
new AS (SELECT * FROM links WHERE year = $year),
parts AS (
  SELECT exporter_name, 'new' AS part, v FROM new
  WHERE NOT EXISTS (SELECT 1 FROM old WHERE old.exporter_name = new.exporter_name
    AND old.importer_name = new.importer_name AND old.sitc2_code IS NOT DISTINCT FROM new.sitc2_code)
  UNION ALL
  SELECT exporter_name, 'ended', -v FROM old
  WHERE NOT EXISTS (SELECT 1 FROM new WHERE old.exporter_name = new.exporter_name
    AND old.importer_name = new.importer_name AND old.sitc2_code IS NOT DISTINCT FROM new.sitc2_code)
  UNION ALL
  SELECT old.exporter_name, 'kept', new.v - old.v FROM old JOIN new ON old.exporter_name = new.exporter_name
    AND old.importer_name = new.importer_name AND old.sitc2_code IS NOT DISTINCT FROM new.sitc2_code
)
SELECT exporter_name AS exporter, SUM(v)::BIGINT AS change,
  COALESCE(SUM(v) FILTER (part = 'new'), 0)::BIGINT AS new_links,
  COALESCE(SUM(v) FILTER (part = 'ended'), 0)::BIGINT AS ended_links,
  COALESCE(SUM(v) FILTER (part = 'kept'), 0)::BIGINT AS kept_links
FROM parts GROUP BY exporter_name
