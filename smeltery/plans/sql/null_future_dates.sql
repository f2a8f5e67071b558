SELECT cid, raw.bdate AS raw_bdate, bdate FROM demographics_beside_raw
