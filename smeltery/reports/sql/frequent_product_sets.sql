WITH RECURSIVE total AS (SELECT count(DISTINCT basket) AS orders FROM ordered_products),
occurrences (basket, members, order_count) AS (
  SELECT basket, [product], 0::BIGINT FROM ordered_products
  UNION ALL
  SELECT basket, list_append(members, product), count(*) OVER (PARTITION BY members, product) AS n
  FROM occurrences JOIN ordered_products USING (basket)
  WHERE product > members[-1]
  QUALIFY n >= 5 AND 10000 * n >= (SELECT orders FROM total))
SELECT DISTINCT array_to_string(members, ',') AS products, len(members)::INT AS set_size,
  order_count, order_count / (SELECT orders FROM total) AS support
FROM occurrences
WHERE len(members) > 1
