
-- Appointments per doctor with the doctor's name.
SELECT f.doctor_id, d.full_name, sum(f.appointment_count)::BIGINT AS appointments FROM fct_appointments f LEFT JOIN (SELECT doctor_id, min(full_name) AS full_name, min(specialization) AS specialization, min(hospital_branch) AS hospital_branch FROM dim_doctor WHERE doctor_id IS NOT NULL GROUP BY doctor_id) d ON f.doctor_id = d.doctor_id GROUP BY f.doctor_id, d.full_name
