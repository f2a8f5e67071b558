SELECT COLUMNS('^cst_')
FROM standardized_customer_records
QUALIFY row_number() OVER (PARTITION BY cst_id ORDER BY precedence) = 1
