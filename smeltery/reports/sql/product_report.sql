SELECT *, row_number() OVER by_revenue AS revenue_rank,
  sum(sales_amount) OVER by_revenue / nullif(sum(sales_amount) OVER (), 0) AS cumulative_share
FROM (SELECT product_key, product_number, category, count(DISTINCT customer_key) AS buyer_count,
        coalesce(sum(fact.quantity), 0)::BIGINT AS quantity,
        coalesce(sum(fact.sales_amount), 0)::BIGINT AS sales_amount,
        coalesce(sum(fact.sales_amount - fact.quantity::BIGINT * cost), 0)::BIGINT AS margin
      FROM dim_product LEFT JOIN fact_sales fact USING (product_key)
      GROUP BY ALL)
WINDOW by_revenue AS (ORDER BY sales_amount DESC, product_key)
