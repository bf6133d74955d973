-- Every country's exports, imports and balance.
WITH e AS (SELECT exporter_name AS country, sum(value) AS exports FROM trade_flows WHERE year = $year GROUP BY exporter_name),
i AS (SELECT importer_name AS country, sum(value) AS imports FROM trade_flows WHERE year = $year GROUP BY importer_name)
SELECT coalesce(e.country, i.country) AS country,
       CAST(e.exports AS BIGINT) AS exports, CAST(i.imports AS BIGINT) AS imports,
       CAST(CASE WHEN e.exports IS NULL AND i.imports IS NULL THEN NULL
                 ELSE coalesce(e.exports, 0) - coalesce(i.imports, 0) END AS BIGINT) AS balance
FROM e FULL OUTER JOIN i ON e.country = i.country
