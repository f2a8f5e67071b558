SELECT row_number() OVER (ORDER BY cst_id NULLS FIRST) AS customer_key, cst_id
FROM silver_customers
