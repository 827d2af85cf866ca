
-- Count, share and mean cost per treatment type.
SELECT treatment_type, count(*) AS treatments, count(*)::DOUBLE / sum(count(*)) OVER () AS share, avg(cost)::DOUBLE AS avg_cost FROM fct_treatments GROUP BY treatment_type
