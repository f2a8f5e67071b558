SELECT * FROM crm_cust_info
UNION ALL
SELECT * EXCLUDE (batch_no) FROM stg_crm_cust_info
WHERE cst_create_date > (SELECT mark FROM high_water_mark)
