
-- Patients and share per gender.
SELECT gender, count(DISTINCT patient_id) AS patients, count(DISTINCT patient_id)::DOUBLE / sum(count(DISTINCT patient_id)) OVER () AS share FROM dim_patient GROUP BY gender
