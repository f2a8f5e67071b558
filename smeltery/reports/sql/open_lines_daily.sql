WITH lines AS (
  SELECT sls_order_dt AS ordered, coalesce(sls_ship_dt, DATE '9999-12-31') AS shipped, sls_due_dt,
    count(*) AS lines, sum(sls_sales) AS amount
  FROM silver_sales GROUP BY ALL),
backlog AS (
  SELECT day, sum(lines) AS lines, sum(amount) AS amount,
    sum(lines) FILTER (sls_due_dt < day) AS overdue
  FROM days_since_first_order JOIN lines ON ordered <= day AND day < shipped GROUP BY ALL)
SELECT day AS snapshot_date, coalesce(lines, 0)::BIGINT AS open_lines,
  coalesce(amount, 0)::BIGINT AS open_amount, coalesce(overdue, 0)::BIGINT AS overdue_lines
FROM days_since_first_order LEFT JOIN backlog USING (day)
