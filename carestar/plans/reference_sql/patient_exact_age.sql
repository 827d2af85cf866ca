
-- Completed years at 2026-06-20.
SELECT patient_id, date_of_birth, CAST(2026 - year(date_of_birth) - CASE WHEN month(date_of_birth) > 6 OR (month(date_of_birth) = 6 AND day(date_of_birth) > 20) THEN 1 ELSE 0 END AS INTEGER) AS age FROM dim_patient
