SELECT * EXCLUDE (raw) FROM products_beside_raw
