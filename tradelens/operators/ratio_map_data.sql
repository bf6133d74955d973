-- Two-way partners with the ratio, the log of the rounded ratio and a position on (0.1, 3).

WITH e AS (
    SELECT importer_name AS partner, min(upper(importer_id)) AS partner_code, sum(value) AS x
    FROM trade_flows WHERE year = $year AND exporter_name = $country GROUP BY importer_name),
i AS (
    SELECT exporter_name AS partner, sum(value) AS x
    FROM trade_flows WHERE year = $year AND importer_name = $country GROUP BY exporter_name)
,
r AS (SELECT e.partner, e.partner_code, round(CAST(e.x AS DOUBLE) / NULLIF(i.x, 0), 3) AS trade_ratio
      FROM e JOIN i ON e.partner = i.partner)
SELECT partner, partner_code, trade_ratio,
       round(CASE WHEN trade_ratio > 0 THEN log10(trade_ratio) END, 6) AS log_ratio,
       round(CASE WHEN trade_ratio IS NOT NULL
                  THEN (least(greatest(trade_ratio, 0.1), 3) - 0.1) / (3 - 0.1) END, 6) AS scale_pos
FROM r
