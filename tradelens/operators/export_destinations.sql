-- Distinct buyers of one country.
SELECT DISTINCT importer_name AS partner
FROM trade_flows
WHERE year = $year AND exporter_name = $country
