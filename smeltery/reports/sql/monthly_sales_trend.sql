WITH sold AS (
  SELECT category, date_trunc('month', order_date)::DATE AS month, sum(sales_amount) AS amount
  FROM star_lines WHERE order_date IS NOT NULL GROUP BY ALL),
months AS (
  SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS order_month
  FROM sold),
grid AS (
  SELECT known.category, order_month, coalesce(amount, 0)::BIGINT AS sales_amount
  FROM (SELECT category, unnest((SELECT list(order_month) FROM months)) AS order_month
        FROM (SELECT DISTINCT category FROM sold)) known
  LEFT JOIN sold ON sold.category IS NOT DISTINCT FROM known.category AND month = order_month)
SELECT *,
  (sum(sales_amount) OVER (PARTITION BY category, year(order_month) ORDER BY order_month))::BIGINT
    AS year_to_date,
  lag(sales_amount, 12) OVER (PARTITION BY category ORDER BY order_month) AS prior_year_amount,
  (sales_amount - prior_year_amount) / nullif(prior_year_amount, 0) AS growth
FROM grid
