SELECT cst_id, raw.cst_gndr AS raw_cst_gndr, cst_gndr FROM customers_beside_raw
