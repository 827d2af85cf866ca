
-- NULL counts of raw keys and checked keys.
SELECT * FROM (
SELECT 'raw_patients' AS model, 'patient_id' AS column_name, count(*) FILTER (WHERE patient_id IS NULL) AS null_rows FROM raw_patients
UNION ALL
SELECT 'raw_doctors' AS model, 'doctor_id' AS column_name, count(*) FILTER (WHERE doctor_id IS NULL) AS null_rows FROM raw_doctors
UNION ALL
SELECT 'raw_appointments' AS model, 'appointment_id' AS column_name, count(*) FILTER (WHERE appointment_id IS NULL) AS null_rows FROM raw_appointments
UNION ALL
SELECT 'raw_treatments' AS model, 'treatment_id' AS column_name, count(*) FILTER (WHERE treatment_id IS NULL) AS null_rows FROM raw_treatments
UNION ALL
SELECT 'raw_billing' AS model, 'bill_id' AS column_name, count(*) FILTER (WHERE bill_id IS NULL) AS null_rows FROM raw_billing
UNION ALL
SELECT 'stg_patients' AS model, 'patient_id' AS column_name, count(*) FILTER (WHERE patient_id IS NULL) AS null_rows FROM stg_patients
UNION ALL
SELECT 'stg_doctors' AS model, 'doctor_id' AS column_name, count(*) FILTER (WHERE doctor_id IS NULL) AS null_rows FROM stg_doctors
UNION ALL
SELECT 'stg_appointments' AS model, 'appointment_id' AS column_name, count(*) FILTER (WHERE appointment_id IS NULL) AS null_rows FROM stg_appointments
UNION ALL
SELECT 'stg_treatments' AS model, 'treatment_id' AS column_name, count(*) FILTER (WHERE treatment_id IS NULL) AS null_rows FROM stg_treatments
UNION ALL
SELECT 'stg_billing' AS model, 'bill_id' AS column_name, count(*) FILTER (WHERE bill_id IS NULL) AS null_rows FROM stg_billing
UNION ALL
SELECT 'dim_patient' AS model, 'patient_id' AS column_name, count(*) FILTER (WHERE patient_id IS NULL) AS null_rows FROM dim_patient
UNION ALL
SELECT 'dim_doctor' AS model, 'doctor_id' AS column_name, count(*) FILTER (WHERE doctor_id IS NULL) AS null_rows FROM dim_doctor
UNION ALL
SELECT 'dim_date' AS model, 'date_key' AS column_name, count(*) FILTER (WHERE date_key IS NULL) AS null_rows FROM dim_date
UNION ALL
SELECT 'fct_appointments' AS model, 'appointment_id' AS column_name, count(*) FILTER (WHERE appointment_id IS NULL) AS null_rows FROM fct_appointments
UNION ALL
SELECT 'fct_treatments' AS model, 'treatment_id' AS column_name, count(*) FILTER (WHERE treatment_id IS NULL) AS null_rows FROM fct_treatments
UNION ALL
SELECT 'fct_billing' AS model, 'bill_id' AS column_name, count(*) FILTER (WHERE bill_id IS NULL) AS null_rows FROM fct_billing
)
