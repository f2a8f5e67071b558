-- The high-water mark that each customer batch meets.
SELECT batch_no,
  greatest((SELECT mark FROM high_water_mark),
    (SELECT max(cst_create_date) FROM stg_crm_cust_info WHERE batch_no < batch.batch_no)) AS mark
FROM (SELECT DISTINCT batch_no FROM stg_crm_cust_info) batch
