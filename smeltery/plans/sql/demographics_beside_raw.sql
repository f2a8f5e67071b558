-- Every demographics row, cleansed, with the delivered row as the struct raw.
SELECT if(upper(raw.cid[1:3]) = 'NAS', raw.cid[4:], raw.cid) AS cid,
  if(raw.bdate <= DATE '2026-01-01', raw.bdate, NULL) AS bdate,
  coalesce(MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}
    [upper(trim(raw.gen, ' '))], 'N/A') AS gen,
  raw
FROM erp_cust_az12 raw
