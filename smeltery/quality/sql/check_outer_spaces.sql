SELECT *
FROM (SELECT 'crm_cust_info', 'cst_key', cst_id::VARCHAR, cst_key FROM silver_customers
      UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_id::VARCHAR, prd_nm FROM silver_products
      UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', id, cat FROM silver_categories
      UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', id, subcat FROM silver_categories
      UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', id, maintenance FROM silver_categories)
  AS cells (table_name, column_name, row_id, value)
WHERE ' ' IN (value[1], value[-1])
