-- Each buyer's share of the country's exports in two years, and the change.
WITH r AS (SELECT * FROM trade_flows WHERE exporter_name = $country AND year IN ($year_before, $year)),
total AS (SELECT year, sum(value) AS total FROM r GROUP BY year),
buyer AS (SELECT DISTINCT importer_name AS partner FROM r),
sold AS (SELECT year, importer_name AS partner, sum(value) AS value FROM r GROUP BY ALL),
share AS (
    SELECT buyer.partner, total.year,
           round(CAST(CASE WHEN sold.partner IS NULL THEN 0 ELSE sold.value END AS DOUBLE)
                 / NULLIF(total.total, 0), 5) AS share
    FROM buyer CROSS JOIN total
    LEFT JOIN sold ON sold.partner = buyer.partner AND sold.year = total.year)
SELECT buyer.partner, b.share AS share_before, a.share AS share_after, round(a.share - b.share, 5) AS change
FROM buyer
LEFT JOIN share b ON b.partner = buyer.partner AND b.year = $year_before
LEFT JOIN share a ON a.partner = buyer.partner AND a.year = $year
