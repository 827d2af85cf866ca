
-- Status counts and rates over all appointments.
SELECT appointments, completed, no_show, cancelled, completed::DOUBLE / nullif(appointments, 0) AS completed_rate, no_show::DOUBLE / nullif(appointments, 0) AS no_show_rate, cancelled::DOUBLE / nullif(appointments, 0) AS cancelled_rate FROM (SELECT sum(appointment_count)::BIGINT AS appointments, sum(is_completed)::BIGINT AS completed, sum(is_no_show)::BIGINT AS no_show, sum(is_cancelled)::BIGINT AS cancelled FROM fct_appointments)
