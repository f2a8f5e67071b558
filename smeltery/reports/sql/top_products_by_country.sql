SELECT country, order_year,
  (row_number() OVER (PARTITION BY country, order_year ORDER BY amount DESC, product_key))::INT
    AS revenue_rank,
  product_key, product_number, product_name, amount AS sales_amount
FROM (SELECT country, order_year, product_key, product_number, product_name,
        coalesce(sum(sales_amount), 0)::BIGINT AS amount
      FROM export_sales_wide
      WHERE order_year IS NOT NULL AND product_key IS NOT NULL
      GROUP BY ALL)
QUALIFY revenue_rank <= 10
