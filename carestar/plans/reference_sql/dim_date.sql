
-- The dim_date model.
SELECT * FROM dim_date
