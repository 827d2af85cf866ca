
-- Dangling and NULL counts of unchecked mart references.
SELECT * FROM (
SELECT 'fct_appointments' AS model, 'date_key' AS column_name, 'dim_date' AS parent, count(*) FILTER (WHERE x.date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date y WHERE y.date_key = x.date_key)) AS orphan_rows, count(*) FILTER (WHERE x.date_key IS NULL) AS null_rows FROM fct_appointments x
UNION ALL
SELECT 'fct_treatments' AS model, 'patient_id' AS column_name, 'dim_patient' AS parent, count(*) FILTER (WHERE x.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_patient y WHERE y.patient_id = x.patient_id)) AS orphan_rows, count(*) FILTER (WHERE x.patient_id IS NULL) AS null_rows FROM fct_treatments x
UNION ALL
SELECT 'fct_treatments' AS model, 'doctor_id' AS column_name, 'dim_doctor' AS parent, count(*) FILTER (WHERE x.doctor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_doctor y WHERE y.doctor_id = x.doctor_id)) AS orphan_rows, count(*) FILTER (WHERE x.doctor_id IS NULL) AS null_rows FROM fct_treatments x
UNION ALL
SELECT 'fct_treatments' AS model, 'date_key' AS column_name, 'dim_date' AS parent, count(*) FILTER (WHERE x.date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date y WHERE y.date_key = x.date_key)) AS orphan_rows, count(*) FILTER (WHERE x.date_key IS NULL) AS null_rows FROM fct_treatments x
UNION ALL
SELECT 'fct_billing' AS model, 'patient_id' AS column_name, 'dim_patient' AS parent, count(*) FILTER (WHERE x.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_patient y WHERE y.patient_id = x.patient_id)) AS orphan_rows, count(*) FILTER (WHERE x.patient_id IS NULL) AS null_rows FROM fct_billing x
UNION ALL
SELECT 'fct_billing' AS model, 'treatment_id' AS column_name, 'fct_treatments' AS parent, count(*) FILTER (WHERE x.treatment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fct_treatments y WHERE y.treatment_id = x.treatment_id)) AS orphan_rows, count(*) FILTER (WHERE x.treatment_id IS NULL) AS null_rows FROM fct_billing x
UNION ALL
SELECT 'fct_billing' AS model, 'date_key' AS column_name, 'dim_date' AS parent, count(*) FILTER (WHERE x.date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date y WHERE y.date_key = x.date_key)) AS orphan_rows, count(*) FILTER (WHERE x.date_key IS NULL) AS null_rows FROM fct_billing x
)
