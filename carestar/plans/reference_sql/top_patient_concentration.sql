
-- Share of revenue from the ten highest-billed patients.
SELECT 10 AS k, t.top_revenue, a.total_revenue, t.top_revenue::DOUBLE / nullif(a.total_revenue, 0)::DOUBLE AS share FROM (SELECT CAST(sum(revenue) AS DECIMAL(22,2)) AS top_revenue FROM (SELECT revenue FROM (SELECT patient_id, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, count(*) AS bills FROM fct_billing WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING sum(amount) IS NOT NULL) ORDER BY revenue DESC, patient_id ASC LIMIT 10)) t, (SELECT CAST(sum(amount) AS DECIMAL(22,2)) AS total_revenue FROM fct_billing) a
