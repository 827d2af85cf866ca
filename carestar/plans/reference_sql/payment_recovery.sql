, ranked_loads AS (
  SELECT *, row_number() OVER (PARTITION BY bill_id, _loaded_at ORDER BY patient_id ASC NULLS LAST, treatment_id ASC NULLS LAST, bill_date ASC NULLS LAST, amount ASC NULLS LAST, payment_method ASC NULLS LAST, payment_status ASC NULLS LAST, _source_file ASC NULLS LAST) AS rn
  FROM raw_billing WHERE bill_id IS NOT NULL)
, loads AS (
  SELECT trim(bill_id, ' ') AS bill_id,
         trim(patient_id, ' ') AS patient_id,
         trim(treatment_id, ' ') AS treatment_id,
         CASE WHEN regexp_full_match(trim(bill_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(bill_date, ' '), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(bill_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(bill_date, ' '), '%m/%d/%Y') AS DATE) WHEN regexp_full_match(trim(bill_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(bill_date, ' '), '%d-%b-%Y') AS DATE) END AS bill_date,
         CASE WHEN regexp_full_match(trim(amount, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(12,2)) END AS amount,
         trim(payment_method, ' ') AS payment_method,
         trim(payment_status, ' ') AS payment_status,
         bill_id AS raw_id, CAST(_loaded_at[1:10] AS DATE) AS day, _loaded_at
  FROM ranked_loads WHERE rn = 1)
, latest AS (SELECT * FROM loads QUALIFY row_number() OVER (PARTITION BY raw_id ORDER BY _loaded_at DESC) = 1)
, earliest AS (SELECT * FROM loads QUALIFY row_number() OVER (PARTITION BY raw_id ORDER BY _loaded_at) = 1)
, last_other AS (
  SELECT l.raw_id, max(l._loaded_at) AS until FROM loads l JOIN latest ON latest.raw_id = l.raw_id
  WHERE l.payment_status IS DISTINCT FROM latest.payment_status GROUP BY l.raw_id)
, since AS (
  SELECT l.raw_id, min(l.day) AS day FROM loads l LEFT JOIN last_other o ON o.raw_id = l.raw_id
  WHERE o.until IS NULL OR l._loaded_at > o.until GROUP BY l.raw_id)
SELECT e.payment_status AS first_status, t.payment_status AS last_status, count(*) AS bills, sum(t.amount) AS amount,
       avg(date_diff('day', e.day, s.day)) AS mean_days
FROM earliest e JOIN latest t ON t.raw_id = e.raw_id JOIN since s ON s.raw_id = e.raw_id
GROUP BY e.payment_status, t.payment_status
