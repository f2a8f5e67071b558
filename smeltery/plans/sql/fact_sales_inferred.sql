WITH products AS (
  SELECT number, -row_number() OVER (ORDER BY number) AS inferred_product
  FROM (SELECT DISTINCT upper(rtrim(sls_prd_key, ' ')) AS number FROM star_lines
        WHERE product_key IS NULL AND sls_prd_key IS NOT NULL)),
customers AS (
  SELECT id, -row_number() OVER (ORDER BY id) AS inferred_customer
  FROM (SELECT DISTINCT sls_cust_id AS id FROM star_lines
        WHERE customer_key IS NULL AND sls_cust_id IS NOT NULL))
SELECT order_number,
  coalesce(product_key, inferred_product, 0) AS product_key,
  coalesce(customer_key, inferred_customer, 0) AS customer_key,
  order_date, ship_date, due_date, sales_amount, quantity, price
FROM star_lines
LEFT JOIN products ON upper(rtrim(sls_prd_key, ' ')) = number
LEFT JOIN customers ON sls_cust_id = id
