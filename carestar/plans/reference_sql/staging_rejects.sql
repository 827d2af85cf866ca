
-- Raw rows that staging drops, with the reason.
SELECT * FROM (
SELECT 'raw_patients' AS table_name, patient_id AS raw_key, _loaded_at, _source_file, 'superseded' AS reason FROM ranked_patients WHERE rn > 1
UNION ALL SELECT 'raw_patients', patient_id, _loaded_at, _source_file, 'null_key' FROM raw_patients WHERE patient_id IS NULL
UNION ALL
SELECT 'raw_doctors' AS table_name, doctor_id AS raw_key, _loaded_at, _source_file, 'superseded' AS reason FROM ranked_doctors WHERE rn > 1
UNION ALL SELECT 'raw_doctors', doctor_id, _loaded_at, _source_file, 'null_key' FROM raw_doctors WHERE doctor_id IS NULL
UNION ALL
SELECT 'raw_appointments' AS table_name, appointment_id AS raw_key, _loaded_at, _source_file, 'superseded' AS reason FROM ranked_appointments WHERE rn > 1
UNION ALL SELECT 'raw_appointments', appointment_id, _loaded_at, _source_file, 'null_key' FROM raw_appointments WHERE appointment_id IS NULL
UNION ALL
SELECT 'raw_treatments' AS table_name, treatment_id AS raw_key, _loaded_at, _source_file, 'superseded' AS reason FROM ranked_treatments WHERE rn > 1
UNION ALL SELECT 'raw_treatments', treatment_id, _loaded_at, _source_file, 'null_key' FROM raw_treatments WHERE treatment_id IS NULL
UNION ALL
SELECT 'raw_billing' AS table_name, bill_id AS raw_key, _loaded_at, _source_file, 'superseded' AS reason FROM ranked_billing WHERE rn > 1
UNION ALL SELECT 'raw_billing', bill_id, _loaded_at, _source_file, 'null_key' FROM raw_billing WHERE bill_id IS NULL
)
