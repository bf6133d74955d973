-- RCA of every exporter in every product code, for every year.
WITH ep AS (SELECT year, exporter_name AS exporter, sitc2_code AS product_code, sum(value) AS v
            FROM trade_flows GROUP BY year, exporter_name, sitc2_code),
e AS (SELECT year, exporter, sum(v) AS xe FROM ep GROUP BY year, exporter),
p AS (SELECT year, product_code, sum(v) AS xp FROM ep WHERE product_code IS NOT NULL
      GROUP BY year, product_code),
w AS (SELECT year, sum(v) AS x FROM ep GROUP BY year)
SELECT ep.year, ep.exporter, ep.product_code, CAST(v AS BIGINT) AS export_value,
       (CAST(v AS DOUBLE) / NULLIF(xe, 0)) / NULLIF(CAST(xp AS DOUBLE) / NULLIF(x, 0), 0) AS rca
FROM ep JOIN e ON ep.year = e.year AND ep.exporter = e.exporter
        JOIN p ON ep.year = p.year AND ep.product_code = p.product_code
        JOIN w ON ep.year = w.year
