
-- The stg_treatments model.
SELECT * FROM stg_treatments
