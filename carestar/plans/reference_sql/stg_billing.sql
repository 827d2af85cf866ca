
-- The stg_billing model.
SELECT * FROM stg_billing
