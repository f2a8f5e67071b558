SELECT *
FROM (SELECT 'cst_marital_status', * FROM profile_marital_status
      UNION ALL SELECT 'prd_line', * FROM profile_product_line
      UNION ALL SELECT 'gen', * FROM profile_gender
      UNION ALL SELECT 'cntry', * FROM profile_country
      UNION ALL SELECT 'maintenance', * FROM profile_maintenance)
  AS profiles (column_name, value, row_count)
