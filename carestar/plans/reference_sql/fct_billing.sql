
-- The fct_billing model.
SELECT * FROM fct_billing
