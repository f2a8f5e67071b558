SELECT sls_cust_id AS customer_id, count(*) AS line_count,
  coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount, min(sls_order_dt) AS first_order_date,
  (SELECT min(batch_no) FROM stg_crm_cust_info WHERE cst_id = sls_cust_id) AS arrival_batch
FROM silver_sales
ANTI JOIN crm_cust_info ON cst_id = sls_cust_id
WHERE sls_cust_id IS NOT NULL
GROUP BY sls_cust_id
