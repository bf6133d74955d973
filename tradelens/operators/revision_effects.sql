-- Every revision beside the newest earlier one of its flow, or else the delivered rows.
WITH made AS (
  SELECT *, CASE WHEN lower(trim(action)) = 'upsert' THEN value END AS new_value FROM trade_revisions
), earlier AS (
  SELECT r.revision_id, count(*) AS revisions, arg_max({'v': p.new_value}, (p.revised_at, p.revision_id)).v AS old_value
  FROM made r JOIN made p USING (year, exporter_name, importer_name, sitc2_code)
  WHERE (p.revised_at, p.revision_id) < (r.revised_at, r.revision_id)
  GROUP BY r.revision_id
), effects AS (
  SELECT r.*, CASE WHEN e.revisions > 0 THEN e.old_value
                   ELSE (SELECT SUM(f.value)::BIGINT FROM trade_flows f
                         WHERE f.year = r.year AND f.exporter_name = r.exporter_name
                           AND f.importer_name = r.importer_name AND f.sitc2_code = r.sitc2_code) END AS old_value
  FROM made r LEFT JOIN earlier e USING (revision_id)
)
SELECT revision_id, year, exporter_name AS exporter, importer_name AS importer, sitc2_code AS product_code, revised_at,
       old_value AS value_before, new_value AS value_after, coalesce(new_value, 0) - coalesce(old_value, 0) AS effect
FROM effects
