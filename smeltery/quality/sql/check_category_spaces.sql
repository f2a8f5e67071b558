SELECT *
FROM silver_categories
WHERE ' ' IN (cat[1], cat[-1], subcat[1], subcat[-1], maintenance[1], maintenance[-1])
