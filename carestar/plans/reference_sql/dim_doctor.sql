
-- The dim_doctor model.
SELECT * FROM dim_doctor
