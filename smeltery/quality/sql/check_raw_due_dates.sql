SELECT sls_ord_num, nullif(raw.sls_due_dt, 0) AS sls_due_dt
FROM crm_sales_details raw
WHERE raw.sls_due_dt NOT BETWEEN 19000101 AND 20500101
