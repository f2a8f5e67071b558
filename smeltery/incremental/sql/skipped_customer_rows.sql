SELECT batch_no, cst_id, cst_key, cst_create_date, mark,
  CASE WHEN cst_create_date IS NULL THEN 'no_date'
       WHEN cst_create_date = mark THEN 'same_day' ELSE 'older' END AS reason,
  cst_id IS NOT NULL AND NOT EXISTS (
    SELECT * FROM append_new_customers kept WHERE kept.cst_id = staged.cst_id) AS customer_lost
FROM stg_crm_cust_info staged
JOIN customer_batch_marks USING (batch_no)
WHERE (cst_create_date > mark) IS NOT TRUE
