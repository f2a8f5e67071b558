SELECT grouping(order_year, country, category)::INT AS rolled_up, order_year, country, category,
  count(*) AS line_count, count(DISTINCT order_number) AS order_count,
  coalesce(sum(quantity), 0)::BIGINT AS quantity,
  coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM export_sales_wide
GROUP BY CUBE (order_year, country, category)
HAVING count(*) > 0
