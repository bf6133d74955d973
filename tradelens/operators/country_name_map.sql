-- Every spelled country name with the catalogue country it stands for.
WITH delivered AS (
  SELECT exporter_name AS name, lower(exporter_id) AS id FROM trade_flows
  UNION ALL SELECT importer_name, lower(importer_id) FROM trade_flows
  UNION ALL SELECT entity, lower(code) FROM daily_income
), names AS (
  SELECT name FROM delivered UNION SELECT country_name FROM countries
), ranked AS (
  SELECT name, id, row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, id) AS place
  FROM delivered WHERE id IN (SELECT country_id FROM countries) GROUP BY name, id
), chosen AS (
  SELECT name, CASE WHEN (SELECT count(*) FROM countries c WHERE c.country_name = n.name) = 1
    THEN (SELECT min(country_id) FROM countries c WHERE c.country_name = n.name)
    ELSE (SELECT min(id) FROM ranked r WHERE r.name = n.name AND place = 1) END AS country_id
  FROM names n
)
SELECT name, country_id, (SELECT min(country_name) FROM countries c WHERE c.country_id = chosen.country_id) AS country_name,
  name IN (SELECT exporter_name FROM trade_flows UNION SELECT importer_name FROM trade_flows) AS in_trade,
  name IN (SELECT entity FROM daily_income) AS in_income
FROM chosen
