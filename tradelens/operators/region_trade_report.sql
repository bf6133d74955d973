-- Trade between world regions by year and sector, with all subtotals.
WITH delivered AS (
  SELECT exporter_name AS name, lower(exporter_id) AS id FROM trade_flows
  UNION ALL SELECT importer_name, lower(importer_id) FROM trade_flows
  UNION ALL SELECT entity, lower(code) FROM daily_income
), ranked AS (
  SELECT name, id, row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, id) AS place
  FROM delivered WHERE id IN (SELECT country_id FROM countries) GROUP BY name, id
), regions AS (
  SELECT DISTINCT d.name, coalesce((SELECT min(continent) FROM countries c WHERE c.country_id =
    CASE WHEN (SELECT count(*) FROM countries o WHERE o.country_name = d.name) = 1
      THEN (SELECT min(country_id) FROM countries o WHERE o.country_name = d.name)
      ELSE (SELECT min(id) FROM ranked r WHERE r.name = d.name AND place = 1) END), 'Other') AS region
  FROM delivered d
)
SELECT f.year, e.region AS exporter_region, i.region AS importer_region,
  coalesce(nullif(left(f.sitc2_code, 1), ''), 'none') AS sector, SUM(f.value)::BIGINT AS total, COUNT(*) AS flows
FROM trade_flows f JOIN regions e ON e.name = f.exporter_name JOIN regions i ON i.name = f.importer_name
GROUP BY f.year, CUBE (e.region, i.region, coalesce(nullif(left(f.sitc2_code, 1), ''), 'none'))
