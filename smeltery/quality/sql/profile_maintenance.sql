SELECT maintenance, count(*) AS row_count FROM silver_categories GROUP BY ALL
