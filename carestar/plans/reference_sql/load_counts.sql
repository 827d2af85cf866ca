
-- Rows and distinct raw keys per raw table and load.
SELECT * FROM (
SELECT 'raw_patients' AS table_name, _loaded_at, _source_file, count(*) AS rows, count(DISTINCT patient_id) AS keys FROM raw_patients GROUP BY _loaded_at, _source_file
UNION ALL
SELECT 'raw_doctors' AS table_name, _loaded_at, _source_file, count(*) AS rows, count(DISTINCT doctor_id) AS keys FROM raw_doctors GROUP BY _loaded_at, _source_file
UNION ALL
SELECT 'raw_appointments' AS table_name, _loaded_at, _source_file, count(*) AS rows, count(DISTINCT appointment_id) AS keys FROM raw_appointments GROUP BY _loaded_at, _source_file
UNION ALL
SELECT 'raw_treatments' AS table_name, _loaded_at, _source_file, count(*) AS rows, count(DISTINCT treatment_id) AS keys FROM raw_treatments GROUP BY _loaded_at, _source_file
UNION ALL
SELECT 'raw_billing' AS table_name, _loaded_at, _source_file, count(*) AS rows, count(DISTINCT bill_id) AS keys FROM raw_billing GROUP BY _loaded_at, _source_file
)
