SELECT sls_ord_num, sls_quantity, raw.sls_price AS raw_sls_price,
  raw.sls_sales AS raw_sls_sales, sls_sales
FROM sales_beside_raw
WHERE batch_no IS NULL
