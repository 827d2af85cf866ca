
-- Patients per ten-year age band.
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, count(DISTINCT patient_id) AS patients FROM dim_patient GROUP BY 1
