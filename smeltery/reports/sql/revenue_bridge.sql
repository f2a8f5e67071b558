WITH yearly AS (
  SELECT product_key, category, year(order_date)::INT AS y, sum(quantity) AS q, sum(sales_amount) AS r
  FROM star_lines
  WHERE order_date IS NOT NULL AND product_key IS NOT NULL AND sales_amount IS NOT NULL AND quantity > 0
  GROUP BY ALL
), paired AS (
  SELECT coalesce(now.y, past.y + 1) AS order_year, coalesce(now.category, past.category) AS category,
    now.r, past.r AS r0, (now.q - past.q) * past.r // past.q AS volume
  FROM yearly now FULL JOIN yearly past ON now.product_key = past.product_key AND now.y = past.y + 1
)
SELECT order_year, category,
  coalesce(sum(r0), 0)::BIGINT AS prior_amount,
  coalesce(sum(r) FILTER (r0 IS NULL), 0)::BIGINT AS new_amount,
  coalesce(sum(r0) FILTER (r IS NULL), 0)::BIGINT AS lost_amount,
  coalesce(sum(volume), 0)::BIGINT AS volume_effect,
  coalesce(sum(r - r0 - volume), 0)::BIGINT AS price_effect,
  coalesce(sum(r), 0)::BIGINT AS sales_amount
FROM paired
WHERE order_year > (SELECT min(y) FROM yearly) AND order_year <= (SELECT max(y) FROM yearly)
GROUP BY ALL
