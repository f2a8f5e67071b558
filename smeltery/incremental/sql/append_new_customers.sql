SELECT * FROM crm_cust_info
UNION ALL
SELECT COLUMNS('^cst_') FROM stg_crm_cust_info JOIN customer_batch_marks USING (batch_no)
WHERE cst_create_date > mark
