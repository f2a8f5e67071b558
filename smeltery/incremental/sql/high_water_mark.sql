SELECT coalesce(max(cst_create_date), DATE '1900-01-01') AS mark FROM crm_cust_info
