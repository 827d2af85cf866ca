
-- Bills and revenue of bills whose visit was completed.
SELECT count(*) AS bills, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue FROM fct_billing b WHERE EXISTS (SELECT 1 FROM fct_treatments t JOIN fct_appointments a ON t.appointment_id = a.appointment_id WHERE a.status = 'Completed' AND t.treatment_id = b.treatment_id)
