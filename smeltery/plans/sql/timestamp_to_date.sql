SELECT prd_id, raw.prd_start_dt AS raw_prd_start_dt, prd_start_dt FROM products_beside_raw
