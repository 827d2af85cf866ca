
-- The fct_treatments model.
SELECT * FROM fct_treatments
