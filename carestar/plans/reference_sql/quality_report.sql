
-- The 31 declared checks and their failure counts.
SELECT model, column_name, check_name, failures, failures = 0 AS passed FROM (
SELECT 'stg_patients' AS model, 'patient_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT patient_id FROM stg_patients WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_patients', 'patient_id', 'not_null', (SELECT count(*) FROM stg_patients WHERE patient_id IS NULL)
UNION ALL
SELECT 'stg_doctors' AS model, 'doctor_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT doctor_id FROM stg_doctors WHERE doctor_id IS NOT NULL GROUP BY doctor_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_doctors', 'doctor_id', 'not_null', (SELECT count(*) FROM stg_doctors WHERE doctor_id IS NULL)
UNION ALL
SELECT 'stg_appointments' AS model, 'appointment_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT appointment_id FROM stg_appointments WHERE appointment_id IS NOT NULL GROUP BY appointment_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_appointments', 'appointment_id', 'not_null', (SELECT count(*) FROM stg_appointments WHERE appointment_id IS NULL)
UNION ALL
SELECT 'stg_treatments' AS model, 'treatment_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT treatment_id FROM stg_treatments WHERE treatment_id IS NOT NULL GROUP BY treatment_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_treatments', 'treatment_id', 'not_null', (SELECT count(*) FROM stg_treatments WHERE treatment_id IS NULL)
UNION ALL
SELECT 'stg_billing' AS model, 'bill_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT bill_id FROM stg_billing WHERE bill_id IS NOT NULL GROUP BY bill_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_billing', 'bill_id', 'not_null', (SELECT count(*) FROM stg_billing WHERE bill_id IS NULL)
UNION ALL
SELECT 'dim_patient' AS model, 'patient_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT patient_id FROM dim_patient WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'dim_patient', 'patient_id', 'not_null', (SELECT count(*) FROM dim_patient WHERE patient_id IS NULL)
UNION ALL
SELECT 'dim_doctor' AS model, 'doctor_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT doctor_id FROM dim_doctor WHERE doctor_id IS NOT NULL GROUP BY doctor_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'dim_doctor', 'doctor_id', 'not_null', (SELECT count(*) FROM dim_doctor WHERE doctor_id IS NULL)
UNION ALL
SELECT 'dim_date' AS model, 'date_key' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'dim_date', 'date_key', 'not_null', (SELECT count(*) FROM dim_date WHERE date_key IS NULL)
UNION ALL
SELECT 'fct_appointments' AS model, 'appointment_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT appointment_id FROM fct_appointments WHERE appointment_id IS NOT NULL GROUP BY appointment_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'fct_appointments', 'appointment_id', 'not_null', (SELECT count(*) FROM fct_appointments WHERE appointment_id IS NULL)
UNION ALL
SELECT 'fct_treatments' AS model, 'treatment_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT treatment_id FROM fct_treatments WHERE treatment_id IS NOT NULL GROUP BY treatment_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'fct_treatments', 'treatment_id', 'not_null', (SELECT count(*) FROM fct_treatments WHERE treatment_id IS NULL)
UNION ALL
SELECT 'fct_billing' AS model, 'bill_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT bill_id FROM fct_billing WHERE bill_id IS NOT NULL GROUP BY bill_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'fct_billing', 'bill_id', 'not_null', (SELECT count(*) FROM fct_billing WHERE bill_id IS NULL)
UNION ALL
SELECT 'stg_appointments', 'patient_id', 'relationships', (SELECT count(*) FROM stg_appointments x WHERE x.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_patients y WHERE y.patient_id = x.patient_id))
UNION ALL
SELECT 'stg_appointments', 'doctor_id', 'relationships', (SELECT count(*) FROM stg_appointments x WHERE x.doctor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_doctors y WHERE y.doctor_id = x.doctor_id))
UNION ALL
SELECT 'stg_treatments', 'appointment_id', 'relationships', (SELECT count(*) FROM stg_treatments x WHERE x.appointment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_appointments y WHERE y.appointment_id = x.appointment_id))
UNION ALL
SELECT 'stg_billing', 'treatment_id', 'relationships', (SELECT count(*) FROM stg_billing x WHERE x.treatment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_treatments y WHERE y.treatment_id = x.treatment_id))
UNION ALL
SELECT 'fct_appointments', 'patient_id', 'relationships', (SELECT count(*) FROM fct_appointments x WHERE x.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_patient y WHERE y.patient_id = x.patient_id))
UNION ALL
SELECT 'fct_appointments', 'doctor_id', 'relationships', (SELECT count(*) FROM fct_appointments x WHERE x.doctor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_doctor y WHERE y.doctor_id = x.doctor_id))
UNION ALL
SELECT 'stg_appointments', 'status', 'accepted_values', (SELECT count(DISTINCT status) FROM stg_appointments WHERE status IS NOT NULL AND status NOT IN ('Scheduled', 'Completed', 'Cancelled', 'No-show'))
UNION ALL
SELECT 'stg_billing', 'payment_method', 'accepted_values', (SELECT count(DISTINCT payment_method) FROM stg_billing WHERE payment_method IS NOT NULL AND payment_method NOT IN ('Credit Card', 'Insurance', 'Cash'))
UNION ALL
SELECT 'stg_billing', 'payment_status', 'accepted_values', (SELECT count(DISTINCT payment_status) FROM stg_billing WHERE payment_status IS NOT NULL AND payment_status NOT IN ('Paid', 'Pending', 'Failed'))
)
