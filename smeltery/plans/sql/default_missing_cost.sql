SELECT prd_id, raw.prd_cost AS raw_prd_cost, prd_cost FROM products_beside_raw
