-- Every loaded (batch_no is null) and staged line, cleansed, with the delivered row as raw.
WITH lines AS (
  SELECT *, sls_quantity * abs(sls_price::BIGINT) AS expected
  FROM (SELECT * FROM crm_sales_details UNION ALL BY NAME SELECT * FROM stg_crm_sales_details))
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
  try_strptime(nullif(regexp_extract(COLUMNS('_dt$')::VARCHAR, '^\d{8}$'), ''), '%Y%m%d')::DATE,
  if(raw.sls_sales > 0 AND raw.sls_sales = coalesce(expected, raw.sls_sales),
    raw.sls_sales, expected) AS sls_sales,
  sls_quantity,
  if(raw.sls_price > 0,
    raw.sls_price, raw.sls_sales::BIGINT // nullif(sls_quantity, 0)) AS sls_price,
  batch_no, raw
FROM lines raw
