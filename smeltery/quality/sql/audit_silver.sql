SELECT check_name, finding_count, if(finding_count = 0, 'pass', 'fail') AS status
FROM (SELECT 'customer_pk', count(*) FROM check_customer_pk
      UNION ALL SELECT 'product_pk', count(*) FROM check_product_pk
      UNION ALL SELECT 'customer_key_spaces', count(*) FROM check_customer_key_spaces
      UNION ALL SELECT 'product_name_spaces', count(*) FROM check_product_name_spaces
      UNION ALL SELECT 'category_spaces', count(*) FROM check_category_spaces
      UNION ALL SELECT 'product_cost', count(*) FROM check_product_cost
      UNION ALL SELECT 'product_date_order', count(*) FROM check_product_date_order
      UNION ALL SELECT 'raw_due_dates', count(*) FROM check_raw_due_dates
      UNION ALL SELECT 'sales_date_order', count(*) FROM check_sales_date_order
      UNION ALL SELECT 'sales_arithmetic', count(*) FROM check_sales_arithmetic
      UNION ALL SELECT 'birthdate_range', count(*) FROM check_birthdate_range)
  AS checks (check_name, finding_count)
UNION ALL SELECT 'cst_marital_status', count(*), 'profile' FROM profile_marital_status
UNION ALL SELECT 'prd_line', count(*), 'profile' FROM profile_product_line
UNION ALL SELECT 'gen', count(*), 'profile' FROM profile_gender
UNION ALL SELECT 'cntry', count(*), 'profile' FROM profile_country
UNION ALL SELECT 'maintenance', count(*), 'profile' FROM profile_maintenance
