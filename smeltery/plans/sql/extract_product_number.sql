SELECT prd_id, raw.prd_key AS raw_prd_key, prd_key FROM products_beside_raw
