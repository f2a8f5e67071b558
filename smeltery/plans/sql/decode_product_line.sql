SELECT prd_id, raw.prd_line AS raw_prd_line, prd_line FROM products_beside_raw
