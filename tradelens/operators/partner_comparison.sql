-- For every buyer of the home country: its total exports and its exports to the home country.
WITH d AS (SELECT DISTINCT importer_name AS partner FROM trade_flows WHERE year = $year AND exporter_name = $country)
SELECT d.partner, CAST(sum(f.value) AS BIGINT) AS total_exports,
       CAST(sum(CASE WHEN f.importer_name = $country THEN f.value END) AS BIGINT) AS exports_to_country
FROM d LEFT JOIN trade_flows f ON f.exporter_name = d.partner AND f.year = $year
GROUP BY d.partner
