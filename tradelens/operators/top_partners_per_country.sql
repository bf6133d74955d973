-- Every exporter's k largest buyers, ranked.
WITH p AS (SELECT exporter_name AS exporter, importer_name AS partner, sum(value) AS total
           FROM trade_flows WHERE year = $year GROUP BY exporter_name, importer_name),
k AS (SELECT *, row_number() OVER (PARTITION BY exporter ORDER BY total DESC, partner) AS rank
      FROM p WHERE total IS NOT NULL)
SELECT exporter, CAST(rank AS INTEGER) AS rank, partner, CAST(total AS BIGINT) AS total
FROM k WHERE rank <= $k
