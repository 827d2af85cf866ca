, ids AS (SELECT treatment_id FROM stg_treatments UNION SELECT treatment_id FROM stg_billing)
, figures AS (
  SELECT i.treatment_id,
         (SELECT count(*) FROM stg_treatments t WHERE t.treatment_id IS NOT DISTINCT FROM i.treatment_id) AS treated,
         (SELECT min(cost) FROM stg_treatments t WHERE t.treatment_id IS NOT DISTINCT FROM i.treatment_id) AS cost,
         coalesce(b.bills, 0) AS bills, b.billed, b.without_amount
  FROM ids i LEFT JOIN (
    SELECT treatment_id, count(*) AS bills, sum(amount) AS billed, count(*) - count(amount) AS without_amount
    FROM (SELECT treatment_id, bill_id, min(amount) AS amount FROM stg_billing GROUP BY ALL) GROUP BY treatment_id
  ) b ON b.treatment_id IS NOT DISTINCT FROM i.treatment_id)
SELECT treatment_id, cost, bills, billed, billed - cost AS difference,
       CASE WHEN treated = 0 THEN 'no_treatment' WHEN bills = 0 THEN 'unbilled'
            WHEN cost IS NULL OR without_amount > 0 THEN 'unknown'
            WHEN billed < cost THEN 'short' WHEN billed = cost THEN 'matched' ELSE 'over' END AS outcome
FROM figures
