SELECT cid, bdate, gen FROM demographics_beside_raw
