
-- Patients and billed amount per insurer.
SELECT p.insurance_provider, count(*) AS patients, coalesce(CAST(sum(b.billed) AS DECIMAL(22,2)), 0) AS billed FROM (SELECT patient_id, min(insurance_provider) AS insurance_provider FROM dim_patient WHERE patient_id IS NOT NULL GROUP BY patient_id) p LEFT JOIN (SELECT patient_id, sum(amount) AS billed FROM fct_billing WHERE patient_id IS NOT NULL GROUP BY patient_id) b ON p.patient_id = b.patient_id GROUP BY p.insurance_provider
