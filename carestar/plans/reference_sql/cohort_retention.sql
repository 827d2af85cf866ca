, cohorts AS (
  SELECT patient_id, min(registration_date) AS registered FROM dim_patient
  WHERE registration_date IS NOT NULL GROUP BY patient_id)
, pairs AS (
  SELECT DISTINCT c.patient_id, CAST(date_trunc('month', registered) AS DATE) AS cohort_month,
         (year(date_key) - year(registered)) * 12 + month(date_key) - month(registered) AS months_since
  FROM cohorts c JOIN fct_appointments a ON a.patient_id = c.patient_id AND a.status = 'Completed' AND a.date_key IS NOT NULL)
SELECT cohort_month, CAST(months_since AS INTEGER) AS months_since,
       (SELECT count(*) FROM cohorts WHERE date_trunc('month', registered) = cohort_month) AS cohort_size,
       count(*) AS attending, count(*) / (SELECT count(*) FROM cohorts WHERE date_trunc('month', registered) = cohort_month) AS retention
FROM pairs WHERE months_since >= 0 GROUP BY cohort_month, months_since
