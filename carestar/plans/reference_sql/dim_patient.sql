
-- The dim_patient model.
SELECT * FROM dim_patient
