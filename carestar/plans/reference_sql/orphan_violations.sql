
-- Child rows whose reference has no parent.
SELECT * FROM (
SELECT 'stg_appointments' AS model, 'patient_id' AS column_name, x.appointment_id AS child_key, x.patient_id AS value, 'stg_patients' AS parent FROM stg_appointments x WHERE x.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_patients y WHERE y.patient_id = x.patient_id)
UNION ALL
SELECT 'stg_appointments' AS model, 'doctor_id' AS column_name, x.appointment_id AS child_key, x.doctor_id AS value, 'stg_doctors' AS parent FROM stg_appointments x WHERE x.doctor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_doctors y WHERE y.doctor_id = x.doctor_id)
UNION ALL
SELECT 'stg_treatments' AS model, 'appointment_id' AS column_name, x.treatment_id AS child_key, x.appointment_id AS value, 'stg_appointments' AS parent FROM stg_treatments x WHERE x.appointment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_appointments y WHERE y.appointment_id = x.appointment_id)
UNION ALL
SELECT 'stg_billing' AS model, 'treatment_id' AS column_name, x.bill_id AS child_key, x.treatment_id AS value, 'stg_treatments' AS parent FROM stg_billing x WHERE x.treatment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_treatments y WHERE y.treatment_id = x.treatment_id)
UNION ALL
SELECT 'fct_appointments' AS model, 'patient_id' AS column_name, x.appointment_id AS child_key, x.patient_id AS value, 'dim_patient' AS parent FROM fct_appointments x WHERE x.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_patient y WHERE y.patient_id = x.patient_id)
UNION ALL
SELECT 'fct_appointments' AS model, 'doctor_id' AS column_name, x.appointment_id AS child_key, x.doctor_id AS value, 'dim_doctor' AS parent FROM fct_appointments x WHERE x.doctor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_doctor y WHERE y.doctor_id = x.doctor_id)
)
