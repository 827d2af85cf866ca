
-- Treatment revenue per type, largest first.
SELECT treatment_type, CAST(sum(cost) AS DECIMAL(22,2)) AS revenue FROM fct_treatments GROUP BY treatment_type ORDER BY revenue DESC NULLS LAST, treatment_type ASC
