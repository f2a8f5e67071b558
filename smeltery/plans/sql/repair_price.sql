SELECT sls_ord_num, raw.sls_sales AS raw_sls_sales, sls_quantity,
  raw.sls_price AS raw_sls_price, sls_price
FROM sales_beside_raw
WHERE batch_no IS NULL
