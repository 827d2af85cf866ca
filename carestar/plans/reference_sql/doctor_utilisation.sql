
-- Appointments per active day per doctor, against the busiest doctor.
SELECT p.doctor_id, d.full_name, p.appointments, p.active_days, p.per_active_day,
       p.per_active_day / nullif(max(p.per_active_day) OVER (), 0) AS vs_busiest
FROM (SELECT doctor_id, sum(appointment_count)::BIGINT AS appointments, count(DISTINCT date_key) AS active_days,
             sum(appointment_count)::DOUBLE / nullif(count(DISTINCT date_key), 0) AS per_active_day
      FROM fct_appointments WHERE doctor_id IS NOT NULL AND date_key IS NOT NULL GROUP BY doctor_id) p
LEFT JOIN (SELECT doctor_id, min(full_name) AS full_name FROM dim_doctor WHERE doctor_id IS NOT NULL GROUP BY doctor_id) d
  ON p.doctor_id = d.doctor_id
