WITH orders AS (
  SELECT DISTINCT sls_cust_id AS buyer, sls_order_dt AS ordered
  FROM silver_sales WHERE buyer IS NOT NULL AND ordered IS NOT NULL),
recent AS (
  SELECT ordered + age::INT AS day, buyer, min(age) AS age
  FROM (SELECT *, unnest(range(365)) AS age FROM orders) GROUP BY 1, 2)
SELECT day AS report_date, count(*) FILTER (age < 1) AS active_1d,
  count(*) FILTER (age < 30) AS active_30d, count(age) AS active_365d
FROM days_since_first_order LEFT JOIN recent USING (day)
WHERE day >= (SELECT min(ordered) FROM orders)
GROUP BY day
