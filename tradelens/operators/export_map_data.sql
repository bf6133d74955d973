-- Buyers of one country with total, log total and colour position on (9, 11).
SELECT importer_name AS partner, min(upper(importer_id)) AS partner_code,
       CAST(sum(value) AS BIGINT) AS total,
       round(CASE WHEN sum(value) > 0 THEN log10(sum(value)) END, 6) AS log_total,
       round(CASE WHEN sum(value) > 0 THEN (least(greatest(log10(sum(value)), 9), 11) - 9) / (11 - 9) END, 6) AS scale_pos
FROM trade_flows
WHERE year = $year AND exporter_name = $country
GROUP BY importer_name
