-- Every exporter's total and row count per product code.
SELECT exporter_name AS exporter, sitc2_code AS product_code, min(product_name) AS product_name,
       CAST(sum(value) AS BIGINT) AS total, CAST(count(*) AS BIGINT) AS flows
FROM trade_flows
WHERE year = $year
GROUP BY exporter_name, sitc2_code
