-- Each customer's newest record, cleansed, with that record as the struct raw.
SELECT * FROM standardized_customer_records
WHERE batch_no IS NULL
QUALIFY row_number() OVER (PARTITION BY cst_id ORDER BY precedence) = 1
