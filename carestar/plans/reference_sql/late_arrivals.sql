
-- Days from event date to a key's first load, per table and event month.
SELECT * FROM (
SELECT 'raw_appointments' AS table_name, CAST(year(e) AS INTEGER) AS year, CAST(month(e) AS INTEGER) AS month, count(*) AS keys, count(*) FILTER (WHERE lag > 30) AS late_keys, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (SELECT k.e, datediff('day', k.e, CAST(substring(f.first_load, 1, 10) AS DATE)) AS lag
      FROM (SELECT appointment_id, CASE WHEN regexp_full_match(trim(appointment_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(appointment_date, ' '), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(appointment_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(appointment_date, ' '), '%m/%d/%Y') AS DATE) WHEN regexp_full_match(trim(appointment_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(appointment_date, ' '), '%d-%b-%Y') AS DATE) END AS e FROM ranked_appointments WHERE rn = 1) k
      JOIN (SELECT appointment_id, min(_loaded_at) AS first_load FROM raw_appointments WHERE appointment_id IS NOT NULL GROUP BY appointment_id) f ON k.appointment_id = f.appointment_id)
GROUP BY 1, 2, 3
UNION ALL
SELECT 'raw_treatments' AS table_name, CAST(year(e) AS INTEGER) AS year, CAST(month(e) AS INTEGER) AS month, count(*) AS keys, count(*) FILTER (WHERE lag > 30) AS late_keys, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (SELECT k.e, datediff('day', k.e, CAST(substring(f.first_load, 1, 10) AS DATE)) AS lag
      FROM (SELECT treatment_id, CASE WHEN regexp_full_match(trim(treatment_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(treatment_date, ' '), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(treatment_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(treatment_date, ' '), '%m/%d/%Y') AS DATE) WHEN regexp_full_match(trim(treatment_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(treatment_date, ' '), '%d-%b-%Y') AS DATE) END AS e FROM ranked_treatments WHERE rn = 1) k
      JOIN (SELECT treatment_id, min(_loaded_at) AS first_load FROM raw_treatments WHERE treatment_id IS NOT NULL GROUP BY treatment_id) f ON k.treatment_id = f.treatment_id)
GROUP BY 1, 2, 3
UNION ALL
SELECT 'raw_billing' AS table_name, CAST(year(e) AS INTEGER) AS year, CAST(month(e) AS INTEGER) AS month, count(*) AS keys, count(*) FILTER (WHERE lag > 30) AS late_keys, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (SELECT k.e, datediff('day', k.e, CAST(substring(f.first_load, 1, 10) AS DATE)) AS lag
      FROM (SELECT bill_id, CASE WHEN regexp_full_match(trim(bill_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(bill_date, ' '), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(bill_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(bill_date, ' '), '%m/%d/%Y') AS DATE) WHEN regexp_full_match(trim(bill_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(bill_date, ' '), '%d-%b-%Y') AS DATE) END AS e FROM ranked_billing WHERE rn = 1) k
      JOIN (SELECT bill_id, min(_loaded_at) AS first_load FROM raw_billing WHERE bill_id IS NOT NULL GROUP BY bill_id) f ON k.bill_id = f.bill_id)
GROUP BY 1, 2, 3
UNION ALL
SELECT 'raw_patients' AS table_name, CAST(year(e) AS INTEGER) AS year, CAST(month(e) AS INTEGER) AS month, count(*) AS keys, count(*) FILTER (WHERE lag > 30) AS late_keys, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (SELECT k.e, datediff('day', k.e, CAST(substring(f.first_load, 1, 10) AS DATE)) AS lag
      FROM (SELECT patient_id, CASE WHEN regexp_full_match(trim(registration_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(registration_date, ' '), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(registration_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(registration_date, ' '), '%m/%d/%Y') AS DATE) WHEN regexp_full_match(trim(registration_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(registration_date, ' '), '%d-%b-%Y') AS DATE) END AS e FROM ranked_patients WHERE rn = 1) k
      JOIN (SELECT patient_id, min(_loaded_at) AS first_load FROM raw_patients WHERE patient_id IS NOT NULL GROUP BY patient_id) f ON k.patient_id = f.patient_id)
GROUP BY 1, 2, 3
)
