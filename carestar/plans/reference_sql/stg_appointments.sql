
-- The stg_appointments model.
SELECT * FROM stg_appointments
