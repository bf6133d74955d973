-- The trade store after applying the latest revision of every revised flow key.
WITH 
w AS (SELECT *, row_number() OVER (PARTITION BY year, exporter_name, importer_name, sitc2_code
                                   ORDER BY revised_at DESC, revision_id DESC) AS rn
      FROM trade_revisions),
win AS (SELECT * FROM w WHERE rn = 1)

SELECT f.year, f.exporter_id, f.exporter_name, f.importer_id, f.importer_name, f.sitc2_code,
       f.product_name, f.value, f.reported_at
FROM trade_flows f
WHERE NOT EXISTS (SELECT 1 FROM win
                  WHERE win.year = f.year AND win.exporter_name = f.exporter_name
                    AND win.importer_name = f.importer_name AND win.sitc2_code = f.sitc2_code)
UNION ALL
SELECT year, exporter_id, exporter_name, importer_id, importer_name, sitc2_code, product_name,
       value, received_at
FROM win
WHERE lower(trim(action)) = 'upsert'
