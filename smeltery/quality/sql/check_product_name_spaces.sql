SELECT prd_id, prd_nm FROM silver_products WHERE ' ' IN (prd_nm[1], prd_nm[-1])
