-- Sellers to one country with total, log total and colour position on (6, 11).
SELECT exporter_name AS partner, min(upper(exporter_id)) AS partner_code,
       CAST(sum(value) AS BIGINT) AS total,
       round(CASE WHEN sum(value) > 0 THEN log10(sum(value)) END, 6) AS log_total,
       round(CASE WHEN sum(value) > 0 THEN (least(greatest(log10(sum(value)), 6), 11) - 6) / (11 - 6) END, 6) AS scale_pos
FROM trade_flows
WHERE year = $year AND importer_name = $country
GROUP BY exporter_name
