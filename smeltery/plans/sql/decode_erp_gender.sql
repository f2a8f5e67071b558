SELECT cid, raw.gen AS raw_gen, gen FROM demographics_beside_raw
