-- All exports of the compared country and the part sold to the home country.
SELECT CAST(sum(value) AS BIGINT) AS total_exports,
       CAST(sum(CASE WHEN importer_name = $country THEN value END) AS BIGINT) AS exports_to_partner
FROM trade_flows
WHERE year = $year AND exporter_name = $compared
