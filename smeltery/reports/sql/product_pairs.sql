WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS orders FROM ordered_products)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders,
  a.orders AS orders_a, b.orders AS orders_b,
  count(*) * (SELECT count(DISTINCT basket) FROM counted) / (a.orders * b.orders) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product, a.orders, b.orders
HAVING count(*) >= 5
