-- Exports, imports and balance for every partner, one-way partners included.
WITH e AS (
    SELECT importer_name AS partner, sum(value) AS exports
    FROM trade_flows WHERE year = $year AND exporter_name = $country GROUP BY importer_name),
i AS (
    SELECT exporter_name AS partner, sum(value) AS imports
    FROM trade_flows WHERE year = $year AND importer_name = $country GROUP BY exporter_name)
SELECT coalesce(e.partner, i.partner) AS partner,
       CAST(e.exports AS BIGINT) AS exports, CAST(i.imports AS BIGINT) AS imports,
       CAST(CASE WHEN e.exports IS NULL AND i.imports IS NULL THEN NULL
                 ELSE coalesce(e.exports, 0) - coalesce(i.imports, 0) END AS BIGINT) AS balance
FROM e FULL OUTER JOIN i ON e.partner = i.partner
