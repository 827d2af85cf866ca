
-- Appointments per weekday and hour.
SELECT CAST(dayofweek(date_key) AS INTEGER) AS day_of_week, CAST(substring(appointment_time, 1, 2) AS INTEGER) AS hour, sum(appointment_count)::BIGINT AS appointments FROM fct_appointments GROUP BY 1, 2
