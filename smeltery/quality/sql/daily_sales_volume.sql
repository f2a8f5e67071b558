WITH daily AS (SELECT sls_order_dt AS day, count(*) AS lines FROM silver_sales GROUP BY day),
days AS (SELECT DISTINCT day + 7 * unnest(range(8))::INT AS order_date FROM daily),
looking_back AS (SELECT order_date, unnest(range(8))::INT AS weeks FROM days),
compared AS (
  SELECT order_date,
    max(coalesce(lines, 0)) FILTER (weeks = 0) AS line_count,
    max(coalesce(lines, 0)) FILTER (weeks = 1) AS week_before,
    quantile_disc(coalesce(lines, 0), 0.5) FILTER (weeks > 0) AS usual_lines
  FROM looking_back LEFT JOIN daily ON day = order_date - 7 * weeks
  GROUP BY order_date)
SELECT *,
  CASE WHEN usual_lines = 0 THEN 'unknown'
       WHEN abs(line_count - usual_lines) <= 5 * sqrt(usual_lines) THEN 'usual'
       WHEN line_count * 1.75 < least(usual_lines, week_before) THEN 'low'
       WHEN line_count > greatest(usual_lines, week_before) * 1.75 THEN 'high'
       ELSE 'usual' END AS status
FROM compared
WHERE order_date < DATE '2026-01-01' AND line_count + usual_lines > 0
