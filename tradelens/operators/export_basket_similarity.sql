-- Cosine similarity of every two exporters' value vectors over product codes.
WITH v AS (SELECT exporter_name AS exporter, sitc2_code, CAST(sum(value) AS DOUBLE) AS v
           FROM trade_flows WHERE year = $year AND sitc2_code IS NOT NULL AND value IS NOT NULL
           GROUP BY exporter_name, sitc2_code),
n AS (SELECT exporter, sqrt(sum(v * v)) AS norm FROM v GROUP BY exporter HAVING sqrt(sum(v * v)) > 0),
d AS (SELECT a.exporter AS exporter_a, b.exporter AS exporter_b, sum(a.v * b.v) AS dot
      FROM v a JOIN v b ON a.sitc2_code = b.sitc2_code AND a.exporter < b.exporter
      GROUP BY a.exporter, b.exporter)
SELECT exporter_a, exporter_b, least(1.0, greatest(-1.0, dot / (na.norm * nb.norm))) AS similarity
FROM d JOIN n na ON na.exporter = d.exporter_a JOIN n nb ON nb.exporter = d.exporter_b
WHERE dot <> 0
