-- Exports / imports per partner trading with the country in both directions.

WITH e AS (
    SELECT importer_name AS partner, min(upper(importer_id)) AS partner_code, sum(value) AS x
    FROM trade_flows WHERE year = $year AND exporter_name = $country GROUP BY importer_name),
i AS (
    SELECT exporter_name AS partner, sum(value) AS x
    FROM trade_flows WHERE year = $year AND importer_name = $country GROUP BY exporter_name)

SELECT e.partner, round(CAST(e.x AS DOUBLE) / NULLIF(i.x, 0), 3) AS trade_ratio
FROM e JOIN i ON e.partner = i.partner
ORDER BY trade_ratio NULLS FIRST, partner
