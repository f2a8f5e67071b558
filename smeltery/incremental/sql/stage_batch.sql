SELECT * EXCLUDE (batch_no) FROM stg_crm_cust_info QUALIFY batch_no = max(batch_no) OVER ()
