
-- Bills whose patient differs from their visit's patient.
SELECT b.bill_id, b.treatment_id, b.patient_id AS bill_patient_id, t.patient_id AS visit_patient_id FROM fct_billing b JOIN fct_treatments t ON b.treatment_id = t.treatment_id WHERE t.patient_id IS NOT NULL AND (b.patient_id IS NULL OR b.patient_id <> t.patient_id)
