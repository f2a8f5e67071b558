SELECT raw.* EXCLUDE (batch_no, expected), copies, (copies - 1) * repaired AS surplus_amount
FROM (SELECT raw, sls_sales AS repaired, count(*) AS copies
      FROM sales_beside_raw WHERE batch_no IS NULL GROUP BY ALL)
WHERE copies > 1
