SELECT *
FROM (SELECT product_key, count(*) AS duplicate_count FROM dim_product GROUP BY ALL)
WHERE duplicate_count > 1
