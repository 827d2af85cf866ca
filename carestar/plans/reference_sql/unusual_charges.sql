, priced AS (SELECT *, CAST(cost * 100 AS DOUBLE) AS cents, lower(treatment_type) AS kind FROM stg_treatments WHERE cost IS NOT NULL)
, quartiles AS (SELECT kind, quantile_cont(cents, 0.25) AS q1, quantile_cont(cents, 0.75) AS q3 FROM priced GROUP BY kind)
SELECT treatment_id, appointment_id, treatment_type, cost,
       (q1 - 3 * (q3 - q1)) / 100 AS low, (q3 + 3 * (q3 - q1)) / 100 AS high
FROM priced p JOIN quartiles q ON p.kind IS NOT DISTINCT FROM q.kind
WHERE cents < q1 - 3 * (q3 - q1) OR cents > q3 + 3 * (q3 - q1)
