-- The current corrected value of every flow key whose latest revision is an upsert.
WITH 
w AS (SELECT *, row_number() OVER (PARTITION BY year, exporter_name, importer_name, sitc2_code
                                   ORDER BY revised_at DESC, revision_id DESC) AS rn
      FROM trade_revisions),
win AS (SELECT * FROM w WHERE rn = 1)

SELECT year, exporter_name, importer_name, sitc2_code, value, revision_id, revised_at
FROM win
WHERE lower(trim(action)) = 'upsert'
