SELECT raw.cid AS raw_cid, cid FROM locations_beside_raw
