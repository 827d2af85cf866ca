
-- Billed, collected and collection rate per insurer.
SELECT insurance_provider, billed, paid, paid::DOUBLE / nullif(billed, 0)::DOUBLE AS collection_rate FROM (SELECT p.insurance_provider, CAST(sum(b.amount) AS DECIMAL(22,2)) AS billed, CAST(sum(b.amount_paid) AS DECIMAL(22,2)) AS paid FROM fct_billing b LEFT JOIN (SELECT patient_id, min(insurance_provider) AS insurance_provider FROM dim_patient WHERE patient_id IS NOT NULL GROUP BY patient_id) p ON b.patient_id = p.patient_id GROUP BY p.insurance_provider)
