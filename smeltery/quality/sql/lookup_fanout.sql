WITH offered (lookup_name, key) AS (
  SELECT 'demographics', cid FROM silver_demographics
  UNION ALL SELECT 'locations', cid FROM silver_locations
  UNION ALL SELECT 'categories', id FROM silver_categories
  UNION ALL SELECT 'products', product_number FROM dim_product),
used (name, key) AS (
  SELECT unnest(['demographics', 'locations']), cst_key FROM silver_customers
  UNION ALL SELECT 'categories', cat_id FROM current_versions
  UNION ALL SELECT 'products', sls_prd_key FROM silver_sales),
repeated AS (
  SELECT lookup_name, upper(rtrim(key, ' ')) AS lookup_key, count(*) AS lookup_rows
  FROM offered WHERE key IS NOT NULL GROUP BY ALL HAVING lookup_rows > 1)
SELECT lookup_name, lookup_key, lookup_rows, count(key) AS using_rows,
  count(key) * (lookup_rows - 1) AS extra_rows
FROM repeated
LEFT JOIN used ON name = lookup_name AND upper(rtrim(key, ' ')) = lookup_key
GROUP BY lookup_name, lookup_key, lookup_rows
