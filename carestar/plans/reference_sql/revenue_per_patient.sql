
-- Revenue over distinct billed patients.
SELECT revenue, patients, revenue::DOUBLE / nullif(patients, 0) AS revenue_per_patient FROM (SELECT CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, count(DISTINCT patient_id) AS patients FROM fct_billing)
