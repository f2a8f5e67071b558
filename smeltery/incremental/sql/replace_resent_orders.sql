SELECT COLUMNS('^sls_'), coalesce(line.batch_no, 0) AS batch_no
FROM sales_beside_raw line
QUALIFY sls_ord_num IS NULL OR line.batch_no IS NOT DISTINCT FROM
  max(line.batch_no) OVER (PARTITION BY upper(rtrim(sls_ord_num, ' ')))
