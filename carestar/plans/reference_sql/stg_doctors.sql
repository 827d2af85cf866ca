
-- The stg_doctors model.
SELECT * FROM stg_doctors
