SELECT fact.*, customer.* EXCLUDE (customer_key), product.* EXCLUDE (product_key)
FROM fact_sales fact
LEFT JOIN dim_customers customer USING (customer_key)
LEFT JOIN dim_product product USING (product_key)
WHERE customer.customer_key IS NULL OR product.product_key IS NULL
