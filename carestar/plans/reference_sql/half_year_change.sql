
-- Second half against first half of each year.
SELECT year, first_half, second_half, second_half::DOUBLE / nullif(first_half, 0)::DOUBLE - 1 AS change FROM (SELECT CAST(year(date_key) AS INTEGER) AS year, CAST(sum(CASE WHEN month(date_key) <= 6 THEN amount END) AS DECIMAL(22,2)) AS first_half, CAST(sum(CASE WHEN month(date_key) > 6 THEN amount END) AS DECIMAL(22,2)) AS second_half FROM fct_billing WHERE date_key IS NOT NULL GROUP BY 1)
