
-- The fct_appointments model.
SELECT * FROM fct_appointments
