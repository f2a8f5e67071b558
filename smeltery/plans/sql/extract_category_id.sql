SELECT prd_id, raw.prd_key AS raw_prd_key, cat_id FROM products_beside_raw
