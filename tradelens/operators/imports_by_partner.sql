-- Imports of one country from each seller, with the seller's upper-case code.
SELECT exporter_name AS partner, min(upper(exporter_id)) AS partner_code,
       CAST(sum(value) AS BIGINT) AS total
FROM trade_flows
WHERE year = $year AND importer_name = $country
GROUP BY exporter_name
ORDER BY total DESC NULLS LAST, partner
