
-- The ten highest-billed patients.
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY revenue DESC, patient_id ASC) AS INTEGER) AS rank, patient_id, revenue, bills FROM (SELECT patient_id, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, count(*) AS bills FROM fct_billing WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING sum(amount) IS NOT NULL)) WHERE rank <= 10
