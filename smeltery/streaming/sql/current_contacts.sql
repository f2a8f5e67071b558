SELECT upper(rtrim(contact.customerid, ' ')) AS customerid, name, email, updatedate
FROM (SELECT *, true AS streamed FROM stg_crm_cust_contact
      UNION ALL BY NAME SELECT *, false AS streamed FROM crm_cust_contact) contact
WHERE contact.customerid IS NOT NULL
QUALIFY 1 = row_number() OVER (
  PARTITION BY upper(rtrim(contact.customerid, ' '))
  ORDER BY streamed DESC, updatedate DESC NULLS LAST, batch_no DESC, name NULLS FIRST,
    email NULLS FIRST)
