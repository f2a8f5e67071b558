SELECT cntry, count(*) AS row_count FROM silver_locations GROUP BY ALL ORDER BY ALL
