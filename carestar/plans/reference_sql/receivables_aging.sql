, day AS (SELECT max(date_key) AS as_of FROM fct_billing)
, open_bills AS (
  SELECT patient_id, payment_status, coalesce(amount, 0) AS amount, date_key, date_diff('day', date_key, as_of) AS age
  FROM fct_billing, day WHERE payment_status IN ('Pending', 'Failed'))
SELECT patient_id, count(*) AS open_bills,
       sum(CASE WHEN payment_status = 'Pending' THEN amount ELSE 0 END) AS pending,
       sum(CASE WHEN payment_status = 'Failed' THEN amount ELSE 0 END) AS failed,
       sum(amount) AS outstanding,
       sum(CASE WHEN age BETWEEN 0 AND 30 THEN amount ELSE 0 END) AS days_0_30,
       sum(CASE WHEN age BETWEEN 31 AND 60 THEN amount ELSE 0 END) AS days_31_60,
       sum(CASE WHEN age BETWEEN 61 AND 90 THEN amount ELSE 0 END) AS days_61_90,
       sum(CASE WHEN age > 90 THEN amount ELSE 0 END) AS days_over_90,
       sum(CASE WHEN date_key IS NULL THEN amount ELSE 0 END) AS undated,
       min(date_key) AS oldest_date
FROM open_bills GROUP BY patient_id
