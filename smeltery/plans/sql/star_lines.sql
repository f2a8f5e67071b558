-- Every silver line beside its rows of both dimensions.
SELECT *
FROM silver_sales
  AS line (order_number, sls_prd_key, sls_cust_id, order_date, ship_date, due_date, sales_amount,
           quantity, price)
LEFT JOIN dim_product ON upper(rtrim(sls_prd_key, ' ')) = upper(rtrim(product_number, ' '))
LEFT JOIN dim_customers ON sls_cust_id = customer_id
