
-- Appointments per year and month.
SELECT CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month, sum(appointment_count)::BIGINT AS appointments FROM fct_appointments GROUP BY 1, 2
