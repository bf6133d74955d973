-- Exports of one country to each buyer, with the buyer's upper-case code.
SELECT importer_name AS partner, min(upper(importer_id)) AS partner_code,
       CAST(sum(value) AS BIGINT) AS total
FROM trade_flows
WHERE year = $year AND exporter_name = $country
GROUP BY importer_name
ORDER BY total DESC NULLS LAST, partner
