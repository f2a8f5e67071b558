SELECT country, date_trunc('month', order_date)::DATE AS order_month, count(*) AS line_count,
  count(*) FILTER (ship_date > due_date) AS late_lines, late_lines / line_count AS late_share,
  avg(ship_date - order_date) AS mean_days,
  list_sort(list(ship_date - order_date))[(9 * count(*) + 9) // 10]::INT AS p90_days
FROM star_lines
WHERE order_date <= ship_date AND order_date <= due_date
GROUP BY country, order_month
