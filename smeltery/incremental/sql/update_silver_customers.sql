SELECT COLUMNS('^cst_'), coalesce(batch_no, 0) AS batch_no
FROM standardized_customer_records
LEFT JOIN customer_batch_marks USING (batch_no)
WHERE mark IS NULL OR cst_create_date > mark
QUALIFY row_number() OVER (PARTITION BY cst_id ORDER BY precedence) = 1
