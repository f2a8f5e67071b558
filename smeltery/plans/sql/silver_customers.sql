SELECT COLUMNS('^cst_') FROM customers_beside_raw
