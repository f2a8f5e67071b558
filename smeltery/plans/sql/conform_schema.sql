WITH lines AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text
  FROM daily_feed_lines WHERE feed = 'crm_sales_details'
), headers AS (
  SELECT file_name, if(contains(text, ';') AND NOT contains(text, ','), ';', ',') AS separator,
    [lower(trim(name, ' ')) FOR name IN string_split(ltrim(text, chr(65279)), separator)] AS names
  FROM lines WHERE line_no = 1
), bound AS (
  SELECT [nullif(string_split(text, separator)[list_position(names, name)], '') FOR name IN [
    'sls_ord_num', 'sls_prd_key', 'sls_cust_id', 'sls_order_dt', 'sls_ship_dt', 'sls_due_dt',
    'sls_sales', 'sls_quantity', 'sls_price']] AS v
  FROM lines JOIN headers USING (file_name)
  WHERE line_no <> 1 AND text <> '' AND len(string_split(text, separator)) = len(names)
), typed AS (
  SELECT v, [if(regexp_full_match(x, '[\x00-\x20]*[+-]?\d+[\x00-\x20]*'), TRY_CAST(x AS BIGINT), NULL)
    FOR x IN v] AS n
  FROM bound WHERE list_count(v) > 0
)
SELECT v[1] AS sls_ord_num, v[2] AS sls_prd_key, n[3] AS sls_cust_id, n[4]::INT AS sls_order_dt,
  n[5]::INT AS sls_ship_dt, n[6]::INT AS sls_due_dt, n[7]::INT AS sls_sales,
  n[8]::INT AS sls_quantity, n[9]::INT AS sls_price
FROM typed
WHERE coalesce(greatest(length(v[1]), length(v[2])), 0) <= 50
  AND list_count(n[3:]) = list_count(v[3:])
  AND list_count([TRY_CAST(x AS INT) FOR x IN n[4:]]) = list_count(v[4:])
