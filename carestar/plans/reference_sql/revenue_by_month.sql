
-- Bills and billed amount per year and month.
SELECT CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month, count(*) AS bills, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue FROM fct_billing GROUP BY 1, 2
