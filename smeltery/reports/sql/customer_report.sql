SELECT customer_key, customer_id, country, gender,
  (2026 - year(birthdate) - (dayofyear(birthdate) > 1)::INT)::INT AS age,
  count(DISTINCT order_number) AS order_count, count(DISTINCT product_key) AS product_count,
  coalesce(sum(fact.sales_amount), 0)::BIGINT AS sales_amount,
  min(order_date) AS first_order_date, max(order_date) AS last_order_date,
  coalesce(sum(fact.sales_amount), 0) / nullif(order_count, 0) AS average_order_value
FROM dim_customers
LEFT JOIN fact_sales fact USING (customer_key)
GROUP BY customer_key, customer_id, country, gender, birthdate
