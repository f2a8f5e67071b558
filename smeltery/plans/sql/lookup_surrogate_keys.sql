SELECT order_number AS sls_ord_num, sls_prd_key, product_key, sls_cust_id, customer_key
FROM star_lines
