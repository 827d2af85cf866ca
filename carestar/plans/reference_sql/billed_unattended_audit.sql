
-- Bills on missed or cancelled visits.
SELECT b.bill_id, b.treatment_id, t.appointment_id, a.status, b.amount FROM fct_billing b JOIN fct_treatments t ON b.treatment_id = t.treatment_id JOIN fct_appointments a ON t.appointment_id = a.appointment_id WHERE a.status IN ('No-show', 'Cancelled')
