SELECT customer.*, bdate, gen, cntry, coalesce(nullif(cst_gndr, 'N/A'), gen, 'N/A') AS gender
FROM silver_customers customer
LEFT JOIN silver_demographics person ON upper(rtrim(cst_key, ' ')) = upper(rtrim(person.cid, ' '))
LEFT JOIN silver_locations place ON upper(rtrim(cst_key, ' ')) = upper(rtrim(place.cid, ' '))
