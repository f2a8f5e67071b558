SELECT cid, cntry FROM locations_beside_raw
