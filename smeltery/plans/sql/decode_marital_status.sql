SELECT cst_id, raw.cst_marital_status AS raw_cst_marital_status, cst_marital_status
FROM customers_beside_raw
