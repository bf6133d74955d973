-- Row counts of the five overview datasets of the home country.
SELECT 'ratio_map' AS dataset, CAST(count(*) AS BIGINT) AS rows FROM (
    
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
)
UNION ALL
SELECT 'export_map' AS dataset, CAST(count(*) AS BIGINT) AS rows FROM (
    SELECT importer_name AS partner, min(upper(importer_id)) AS partner_code,
           CAST(sum(value) AS BIGINT) AS total,
           round(CASE WHEN sum(value) > 0 THEN log10(sum(value)) END, 6) AS log_total,
           round(CASE WHEN sum(value) > 0 THEN (least(greatest(log10(sum(value)), 9), 11) - 9) / (11 - 9) END, 6) AS scale_pos
    FROM trade_flows
    WHERE year = $year AND exporter_name = $country
    GROUP BY importer_name
)
UNION ALL
SELECT 'import_map' AS dataset, CAST(count(*) AS BIGINT) AS rows FROM (
    SELECT exporter_name AS partner, min(upper(exporter_id)) AS partner_code,
           CAST(sum(value) AS BIGINT) AS total,
           round(CASE WHEN sum(value) > 0 THEN log10(sum(value)) END, 6) AS log_total,
           round(CASE WHEN sum(value) > 0 THEN (least(greatest(log10(sum(value)), 6), 11) - 6) / (11 - 6) END, 6) AS scale_pos
    FROM trade_flows
    WHERE year = $year AND importer_name = $country
    GROUP BY exporter_name
)
UNION ALL
SELECT 'basket_treemap' AS dataset, CAST(count(*) AS BIGINT) AS rows FROM (
    WITH b AS (
    WITH r AS (SELECT * FROM trade_flows WHERE year = $year AND exporter_name = $country),
    g AS (SELECT product_name, min(sitc2_code) AS product_code,
                 round(CAST(sum(value) AS DOUBLE) / NULLIF((SELECT sum(value) FROM r), 0), 5) AS share
          FROM r GROUP BY product_name)
    SELECT product_name, product_code, share
    FROM g
    WHERE share > $min_share
    
    )
    SELECT product_name, product_code, share, round(share / sum(share) OVER (), 6) AS area
    FROM b
)
UNION ALL
SELECT 'destinations' AS dataset, CAST(count(*) AS BIGINT) AS rows FROM (
    SELECT DISTINCT importer_name AS partner
    FROM trade_flows
    WHERE year = $year AND exporter_name = $country
)
