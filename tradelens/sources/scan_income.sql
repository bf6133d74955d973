-- The income table in the analysis schema: one row per stored row.
SELECT entity AS country, year, median_income
FROM daily_income
