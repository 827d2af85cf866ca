
-- The stg_patients model.
SELECT * FROM stg_patients
