SELECT gen, count(*) AS row_count FROM silver_demographics GROUP BY ALL
