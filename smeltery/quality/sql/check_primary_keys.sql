SELECT 'crm_cust_info' AS table_name, cst_id AS key_value, duplicate_count FROM check_customer_pk
UNION ALL SELECT 'crm_prd_info', * FROM check_product_pk
