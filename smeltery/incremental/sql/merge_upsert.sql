WITH latest AS (
  SELECT *, upper(rtrim(customerid, ' ')) AS key FROM stg_crm_cust_contact
  QUALIFY key IS NULL OR 1 = row_number() OVER (PARTITION BY key ORDER BY
    updatedate DESC NULLS LAST, batch_no DESC, name NULLS FIRST, email NULLS FIRST, customerid))
SELECT loaded.customerid,
  if(key IS NULL, loaded.name, latest.name) AS name,
  if(key IS NULL, loaded.email, latest.email) AS email
FROM crm_cust_contact loaded LEFT JOIN latest ON upper(rtrim(loaded.customerid, ' ')) = key
UNION ALL
SELECT customerid, name, email
FROM latest ANTI JOIN crm_cust_contact loaded ON upper(rtrim(loaded.customerid, ' ')) = key
