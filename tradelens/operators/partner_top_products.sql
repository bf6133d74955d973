-- For every buyer of the home country: its k largest export products, ranked.
WITH d AS (SELECT DISTINCT importer_name AS partner FROM trade_flows WHERE year = $year AND exporter_name = $country),
r AS (SELECT f.* FROM trade_flows f JOIN d ON f.exporter_name = d.partner WHERE f.year = $year),
t AS (SELECT exporter_name, sum(value) AS t FROM r GROUP BY exporter_name),
g AS (SELECT exporter_name, product_name, min(sitc2_code) AS product_code, sum(value) AS s
      FROM r GROUP BY exporter_name, product_name),
sh AS (SELECT g.exporter_name, product_name, product_code,
              round(100 * round(CAST(s AS DOUBLE) / NULLIF(t.t, 0), 5), 3) AS share_pct
       FROM g JOIN t ON g.exporter_name = t.exporter_name),
k AS (SELECT *, row_number() OVER (PARTITION BY exporter_name
                                   ORDER BY share_pct DESC NULLS LAST, product_name) AS rank
      FROM sh WHERE product_name IS NOT NULL AND product_name NOT IN ($exclude))
SELECT exporter_name AS partner, CAST(rank AS INTEGER) AS rank, product_name, product_code, share_pct
FROM k WHERE rank <= $k
