
-- Billed revenue and share per hospital branch.
SELECT d.hospital_branch, CAST(sum(b.amount) AS DECIMAL(22,2)) AS revenue, sum(b.amount)::DOUBLE / nullif(sum(sum(b.amount)) OVER (), 0)::DOUBLE AS share FROM fct_billing b LEFT JOIN (SELECT treatment_id, min(doctor_id) AS doctor_id FROM fct_treatments WHERE treatment_id IS NOT NULL GROUP BY treatment_id) td ON b.treatment_id = td.treatment_id LEFT JOIN (SELECT doctor_id, min(full_name) AS full_name, min(specialization) AS specialization, min(hospital_branch) AS hospital_branch FROM dim_doctor WHERE doctor_id IS NOT NULL GROUP BY doctor_id) d ON td.doctor_id = d.doctor_id GROUP BY d.hospital_branch
