SELECT COLUMNS('^sls_') FROM sales_beside_raw WHERE batch_no IS NULL
