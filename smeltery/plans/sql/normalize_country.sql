SELECT cid, raw.cntry AS raw_cntry, cntry FROM locations_beside_raw
