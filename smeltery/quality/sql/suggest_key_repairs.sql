WITH keys (lookup_name, is_using, spelling) AS (
  SELECT 'demographics', true, cst_key FROM silver_customers
  UNION ALL SELECT 'demographics', false, cid FROM silver_demographics
  UNION ALL SELECT 'locations', true, cst_key FROM silver_customers
  UNION ALL SELECT 'locations', false, cid FROM silver_locations
  UNION ALL SELECT 'categories', true, cat_id FROM current_versions
  UNION ALL SELECT 'categories', false, id FROM silver_categories
  UNION ALL SELECT 'products', true, sls_prd_key FROM silver_sales
  UNION ALL SELECT 'products', false, prd_key FROM current_versions),
counted AS (
  SELECT lookup_name, upper(rtrim(spelling, ' ')) AS lookup_key,
    regexp_replace(regexp_replace(lookup_key, '[^\pL\pN]', '', 'g'), '^(NAS)+', '') AS bare,
    count(*) FILTER (is_using) AS using_rows, bool_or(NOT is_using) AS is_offered
  FROM keys GROUP BY ALL)
SELECT lookup_name, missed.lookup_key, missed.using_rows,
  min(offered.lookup_key) AS suggested_key, count(*) AS candidates
FROM counted missed JOIN counted offered USING (lookup_name, bare)
WHERE bare <> '' AND NOT missed.is_offered AND offered.is_offered
GROUP BY ALL
