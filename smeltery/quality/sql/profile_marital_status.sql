SELECT cst_marital_status, count(*) AS row_count FROM silver_customers GROUP BY ALL
