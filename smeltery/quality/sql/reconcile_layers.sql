SELECT *
FROM (SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS bronze_lines,
        coalesce(sum(raw.sls_sales), 0)::BIGINT AS bronze_amount,
        coalesce(sum(sls_sales), 0)::BIGINT AS silver_amount
      FROM sales_beside_raw WHERE batch_no IS NULL GROUP BY ALL ORDER BY order_month)
POSITIONAL JOIN (
      SELECT count(*) AS gold_lines, coalesce(sum(sales_amount), 0)::BIGINT AS gold_amount,
        count(*) FILTER (orphan) AS orphan_lines,
        coalesce(sum(sales_amount) FILTER (orphan), 0)::BIGINT AS orphan_amount
      FROM (SELECT *, date_trunc('month', order_date) AS order_month,
              customer_key IS NULL OR product_key IS NULL AS orphan
            FROM fact_sales)
      GROUP BY order_month ORDER BY order_month)
