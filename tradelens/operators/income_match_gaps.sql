-- Exporters without an income row of exactly their name for the year.
WITH e AS (SELECT exporter_name AS country, CAST(sum(value) AS BIGINT) AS total_exports
           FROM trade_flows WHERE year = $year GROUP BY exporter_name)
SELECT country, total_exports,
       EXISTS (SELECT 1 FROM daily_income i WHERE i.entity = e.country AND i.year <> $year) AS other_years
FROM e
WHERE NOT EXISTS (SELECT 1 FROM daily_income i WHERE i.entity = e.country AND i.year = $year)
