SELECT upper(rtrim(number, ' ')) AS customer_number,
  count(*) FILTER (source = 'crm') AS crm_rows,
  count(*) FILTER (source = 'demographics') AS demographic_rows,
  count(*) FILTER (source = 'locations') AS location_rows,
  count(DISTINCT gender) FILTER (gender <> 'N/A') = 2 AS gender_conflict
FROM (SELECT 'crm', cst_key, cst_gndr FROM silver_customers
      UNION ALL SELECT 'demographics', cid, gen FROM silver_demographics
      UNION ALL SELECT 'locations', cid, NULL FROM silver_locations)
  AS sources (source, number, gender)
WHERE number IS NOT NULL
GROUP BY ALL
HAVING gender_conflict OR [crm_rows, demographic_rows, location_rows] <> [1, 1, 1]
