SELECT raw.* EXCLUDE (batch_no) FROM customers_beside_raw
