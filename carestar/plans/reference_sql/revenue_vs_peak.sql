
-- Each month's revenue against the best month.
SELECT year, month, revenue, max(revenue) OVER () AS peak_revenue, revenue::DOUBLE / nullif(max(revenue) OVER (), 0)::DOUBLE - 1 AS vs_peak FROM (SELECT CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue FROM fct_billing WHERE date_key IS NOT NULL GROUP BY 1, 2)
