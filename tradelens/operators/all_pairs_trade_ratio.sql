-- Exports / imports for every ordered pair trading in both directions.
WITH p AS (SELECT exporter_name AS a, importer_name AS b, sum(value) AS x
           FROM trade_flows WHERE year = $year GROUP BY exporter_name, importer_name)
SELECT f.a AS country, f.b AS partner, round(CAST(f.x AS DOUBLE) / NULLIF(r.x, 0), 3) AS trade_ratio
FROM p f JOIN p r ON f.a = r.b AND f.b = r.a
