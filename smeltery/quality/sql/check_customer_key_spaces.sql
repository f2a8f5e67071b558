SELECT cst_id, cst_key FROM silver_customers WHERE ' ' IN (cst_key[1], cst_key[-1])
