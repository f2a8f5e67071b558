SELECT cst_id AS customer_id,
  row_number() OVER (ORDER BY arrival NULLS FIRST, cst_id) AS customer_key,
  coalesce(arrival, 0) AS batch_no
FROM (SELECT cst_id, first(batch_no ORDER BY batch_no NULLS FIRST) AS arrival
      FROM standardized_customer_records WHERE cst_id IS NOT NULL GROUP BY ALL)
