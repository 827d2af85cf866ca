
-- Appointments per day.
SELECT date_key, sum(appointment_count)::BIGINT AS appointments FROM fct_appointments GROUP BY date_key
