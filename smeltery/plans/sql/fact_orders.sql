WITH lines AS (
  SELECT *, upper(rtrim(sls_ord_num, ' ')) AS order_number,
    count(*) OVER (PARTITION BY upper(rtrim(sls_ord_num, ' ')), sls_cust_id) AS votes
  FROM silver_sales WHERE sls_ord_num IS NOT NULL
), whole_orders AS (
  SELECT order_number,
    first(sls_cust_id ORDER BY votes DESC, sls_cust_id) FILTER (sls_cust_id IS NOT NULL) AS customer_id,
    min(sls_order_dt) AS order_date, max(sls_due_dt) AS due_date, min(sls_ship_dt) AS first_ship_date,
    if(count(sls_ship_dt) = count(*), max(sls_ship_dt), NULL) AS completed_date,
    count(*) AS line_count, count(*) - count(sls_ship_dt) AS open_lines,
    coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount,
    CASE WHEN bool_or(sls_ship_dt > sls_due_dt) THEN false
         WHEN bool_and(sls_ship_dt IS NOT NULL AND sls_due_dt IS NOT NULL) THEN true END AS on_time
  FROM lines GROUP BY order_number
)
SELECT order_number, customer_id,
  (SELECT min(customer_key) FROM dim_customers d WHERE d.customer_id = o.customer_id) AS customer_key,
  * EXCLUDE (order_number, customer_id)
FROM whole_orders o
