
-- Key values held by more than one row.
SELECT * FROM (
SELECT 'stg_patients' AS model, 'patient_id' AS column_name, CAST(patient_id AS VARCHAR) AS value, count(*) AS occurrences FROM stg_patients WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_doctors' AS model, 'doctor_id' AS column_name, CAST(doctor_id AS VARCHAR) AS value, count(*) AS occurrences FROM stg_doctors WHERE doctor_id IS NOT NULL GROUP BY doctor_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_appointments' AS model, 'appointment_id' AS column_name, CAST(appointment_id AS VARCHAR) AS value, count(*) AS occurrences FROM stg_appointments WHERE appointment_id IS NOT NULL GROUP BY appointment_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_treatments' AS model, 'treatment_id' AS column_name, CAST(treatment_id AS VARCHAR) AS value, count(*) AS occurrences FROM stg_treatments WHERE treatment_id IS NOT NULL GROUP BY treatment_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_billing' AS model, 'bill_id' AS column_name, CAST(bill_id AS VARCHAR) AS value, count(*) AS occurrences FROM stg_billing WHERE bill_id IS NOT NULL GROUP BY bill_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_patient' AS model, 'patient_id' AS column_name, CAST(patient_id AS VARCHAR) AS value, count(*) AS occurrences FROM dim_patient WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_doctor' AS model, 'doctor_id' AS column_name, CAST(doctor_id AS VARCHAR) AS value, count(*) AS occurrences FROM dim_doctor WHERE doctor_id IS NOT NULL GROUP BY doctor_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_date' AS model, 'date_key' AS column_name, CAST(date_key AS VARCHAR) AS value, count(*) AS occurrences FROM dim_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1
UNION ALL
SELECT 'fct_appointments' AS model, 'appointment_id' AS column_name, CAST(appointment_id AS VARCHAR) AS value, count(*) AS occurrences FROM fct_appointments WHERE appointment_id IS NOT NULL GROUP BY appointment_id HAVING count(*) > 1
UNION ALL
SELECT 'fct_treatments' AS model, 'treatment_id' AS column_name, CAST(treatment_id AS VARCHAR) AS value, count(*) AS occurrences FROM fct_treatments WHERE treatment_id IS NOT NULL GROUP BY treatment_id HAVING count(*) > 1
UNION ALL
SELECT 'fct_billing' AS model, 'bill_id' AS column_name, CAST(bill_id AS VARCHAR) AS value, count(*) AS occurrences FROM fct_billing WHERE bill_id IS NOT NULL GROUP BY bill_id HAVING count(*) > 1
)
