-- Every exporter's k largest products as percentages, ranked.

WITH r AS (SELECT * FROM trade_flows WHERE year = $year),
t AS (SELECT exporter_name, sum(value) AS t FROM r GROUP BY exporter_name),
g AS (SELECT exporter_name, product_name, min(sitc2_code) AS product_code, sum(value) AS s
      FROM r GROUP BY exporter_name, product_name),
sh AS (SELECT g.exporter_name, product_name, product_code,
              round(CAST(s AS DOUBLE) / NULLIF(t.t, 0), 5) AS share
       FROM g JOIN t ON g.exporter_name = t.exporter_name)
,
k AS (SELECT exporter_name, product_name, product_code, round(100 * share, 3) AS share_pct,
             row_number() OVER (PARTITION BY exporter_name
                                ORDER BY round(100 * share, 3) DESC NULLS LAST, product_name) AS rank
      FROM sh
      WHERE product_name IS NOT NULL AND product_name NOT IN ($exclude))
SELECT exporter_name AS exporter, CAST(rank AS INTEGER) AS rank, product_name, product_code, share_pct
FROM k
WHERE rank <= $k
