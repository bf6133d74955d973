-- Each entity's most recent known median income up to the year.
WITH k AS (SELECT entity, year, median_income FROM daily_income
           WHERE year <= $year AND median_income IS NOT NULL),
m AS (SELECT entity, max(year) AS year FROM k GROUP BY entity)
SELECT m.entity, m.year, min(k.median_income) AS median_income
FROM m JOIN k ON k.entity = m.entity AND k.year = m.year
GROUP BY m.entity, m.year
