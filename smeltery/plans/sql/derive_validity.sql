SELECT prd_id, prd_key, prd_start_dt, raw.prd_end_dt AS raw_prd_end_dt, prd_end_dt
FROM products_beside_raw
