
-- Patients per registration year.
SELECT CAST(year(registration_date) AS INTEGER) AS registration_year, count(DISTINCT patient_id) AS patients FROM dim_patient GROUP BY 1
