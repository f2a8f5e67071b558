-- Every loaded (batch_no is null) and staged record, cleansed. The lowest precedence wins.
SELECT cst_id, cst_key,
  trim(raw.cst_firstname, ' ') AS cst_firstname,
  trim(raw.cst_lastname, ' ') AS cst_lastname,
  CASE upper(trim(raw.cst_marital_status, ' '))
    WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'N/A' END AS cst_marital_status,
  CASE upper(trim(raw.cst_gndr, ' '))
    WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END AS cst_gndr,
  cst_create_date, batch_no, raw,
  rank() OVER (ORDER BY cst_create_date DESC NULLS LAST, cst_key NULLS FIRST,
    raw.cst_firstname NULLS FIRST, raw.cst_lastname NULLS FIRST,
    raw.cst_marital_status NULLS FIRST, raw.cst_gndr NULLS FIRST) AS precedence
FROM (SELECT * FROM crm_cust_info UNION ALL BY NAME SELECT * FROM stg_crm_cust_info) raw
