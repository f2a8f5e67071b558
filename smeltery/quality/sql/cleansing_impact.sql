-- Each value is compared as text. A raw date is written as the silver date would be.
WITH sales AS (SELECT * FROM sales_beside_raw WHERE batch_no IS NULL),
tables (table_name, names, cells) AS (
  SELECT 'crm_cust_info', ['cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gndr'],
    list([[raw.cst_firstname, cst_firstname], [raw.cst_lastname, cst_lastname],
          [raw.cst_marital_status, cst_marital_status], [raw.cst_gndr, cst_gndr]])
  FROM customers_beside_raw
  UNION ALL
  SELECT 'crm_prd_info', ['prd_cost', 'prd_line', 'prd_end_dt'],
    list([[raw.prd_cost::VARCHAR, prd_cost::VARCHAR], [raw.prd_line, prd_line],
          [raw.prd_end_dt::DATE::VARCHAR, prd_end_dt::VARCHAR]])
  FROM products_beside_raw
  UNION ALL
  SELECT 'crm_sales_details',
    ['sls_order_dt', 'sls_ship_dt', 'sls_due_dt', 'sls_sales', 'sls_price'],
    list([[raw.sls_order_dt::VARCHAR, strftime(sls_order_dt, '%Y%m%d')],
          [raw.sls_ship_dt::VARCHAR, strftime(sls_ship_dt, '%Y%m%d')],
          [raw.sls_due_dt::VARCHAR, strftime(sls_due_dt, '%Y%m%d')],
          [raw.sls_sales::VARCHAR, sls_sales::VARCHAR],
          [raw.sls_price::VARCHAR, sls_price::VARCHAR]])
  FROM sales
  UNION ALL
  SELECT 'erp_cust_az12', ['cid', 'bdate', 'gen'],
    list([[raw.cid, cid], [raw.bdate::VARCHAR, bdate::VARCHAR], [raw.gen, gen]])
  FROM demographics_beside_raw
  UNION ALL
  SELECT 'erp_loc_a101', ['cid', 'cntry'], list([[raw.cid, cid], [raw.cntry, cntry]])
  FROM locations_beside_raw),
named AS (
  SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS nth
  FROM tables)
SELECT table_name, column_name, count(cell) AS row_count,
  count(*) FILTER (cell[nth][1] IS NOT NULL AND cell[nth][2] IS NULL) AS nulled,
  count(*) FILTER (cell[nth][1] IS NULL AND cell[nth][2] IS NOT NULL) AS filled,
  count(*) FILTER (cell[nth][1] <> cell[nth][2]) AS altered
FROM named
LEFT JOIN (SELECT table_name, unnest(cells) AS cell FROM tables) USING (table_name)
GROUP BY ALL
