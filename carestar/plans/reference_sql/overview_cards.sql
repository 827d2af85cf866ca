
-- Appointments, billed revenue and no-show rate.
SELECT a.appointments, b.revenue, a.no_show::DOUBLE / nullif(a.appointments, 0) AS no_show_rate FROM (SELECT sum(appointment_count)::BIGINT AS appointments, sum(is_no_show) AS no_show FROM fct_appointments) a, (SELECT CAST(sum(amount) AS DECIMAL(22,2)) AS revenue FROM fct_billing) b
