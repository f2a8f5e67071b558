-- Every product version, cleansed, with the delivered row as the struct raw.
SELECT prd_id,
  replace(raw.prd_key[1:5], '-', '_') AS cat_id,
  raw.prd_key[7:] AS prd_key,
  prd_nm,
  coalesce(raw.prd_cost, 0) AS prd_cost,
  coalesce(MAP {'M': 'MOUNTAIN', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}
    [upper(trim(raw.prd_line, ' '))], 'N/A') AS prd_line,
  raw.prd_start_dt::DATE AS prd_start_dt,
  lead(raw.prd_start_dt::DATE - 1) OVER history AS prd_end_dt,
  raw
FROM crm_prd_info raw
WINDOW history AS (
  PARTITION BY upper(rtrim(raw.prd_key, ' '))
  ORDER BY raw.prd_start_dt NULLS FIRST, prd_id NULLS FIRST, raw.prd_key NULLS FIRST,
    prd_nm NULLS FIRST, raw.prd_cost NULLS FIRST, raw.prd_line NULLS FIRST,
    raw.prd_end_dt NULLS FIRST)
