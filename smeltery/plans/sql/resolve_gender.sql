SELECT cst_id, cst_gndr, gen, gender FROM enrich_from_lookups
