-- Every location row, cleansed, with the delivered row as the struct raw.
SELECT replace(raw.cid, '-', '') AS cid,
  coalesce(MAP {'DE': 'Germany', 'US': 'United States', 'USA': 'United States'}
    [upper(trim(raw.cntry, ' '))], nullif(trim(raw.cntry, ' '), ''), 'N/A') AS cntry,
  raw
FROM erp_loc_a101 raw
