-- Every day from the earliest order through the snapshot date.
SELECT unnest(generate_series(min(sls_order_dt), DATE '2026-01-01', INTERVAL 1 DAY))::DATE AS day
FROM silver_sales
