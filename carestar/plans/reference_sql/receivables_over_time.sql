
-- Billed, paid, pending, failed and outstanding per month.
SELECT year, month, billed, paid, pending, failed, CASE WHEN pending IS NULL AND failed IS NULL THEN NULL ELSE CAST(coalesce(pending, 0) + coalesce(failed, 0) AS DECIMAL(22,2)) END AS outstanding FROM (SELECT CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month, CAST(sum(amount) AS DECIMAL(22,2)) AS billed, CAST(sum(amount_paid) AS DECIMAL(22,2)) AS paid, CAST(sum(amount_pending) AS DECIMAL(22,2)) AS pending, CAST(sum(amount_failed) AS DECIMAL(22,2)) AS failed FROM fct_billing GROUP BY 1, 2)
