SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, country NULLS FIRST,
    gender NULLS FIRST, birthdate NULLS FIRST) AS customer_key, *
FROM (SELECT cst_id, cst_key, cst_firstname, cst_lastname, cntry, gender, bdate, cst_create_date
      FROM enrich_from_lookups)
  AS named (customer_id, customer_number, first_name, last_name, country, gender, birthdate,
            create_date)
