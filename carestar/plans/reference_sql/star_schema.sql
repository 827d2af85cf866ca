-- Staging models and marts restated in DuckDB SQL over the raw tables: an
-- independent statement of the rules, used by the tests.  Each query file
-- continues this WITH clause with its own SELECT.
WITH
ranked_patients AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY _loaded_at DESC, first_name ASC NULLS LAST, last_name ASC NULLS LAST, gender ASC NULLS LAST, date_of_birth ASC NULLS LAST, contact_number ASC NULLS LAST, address ASC NULLS LAST, registration_date ASC NULLS LAST, insurance_provider ASC NULLS LAST, insurance_number ASC NULLS LAST, email ASC NULLS LAST, _source_file ASC NULLS LAST) AS rn
  FROM raw_patients WHERE patient_id IS NOT NULL
),
stg_patients AS (
  SELECT trim(patient_id, ' ') AS patient_id,
         array_to_string(list_transform(regexp_extract_all(lower(trim(first_name, ' ')), '[\pL\pN'']+|[^\pL\pN'']+'), lambda t: CASE WHEN regexp_matches(t, '^[\pL\pN'']') THEN upper(substring(t, 1, 1)) || substring(t, 2) ELSE t END), '') AS first_name,
         array_to_string(list_transform(regexp_extract_all(lower(trim(last_name, ' ')), '[\pL\pN'']+|[^\pL\pN'']+'), lambda t: CASE WHEN regexp_matches(t, '^[\pL\pN'']') THEN upper(substring(t, 1, 1)) || substring(t, 2) ELSE t END), '') AS last_name,
         upper(trim(gender, ' ')) AS gender,
         CASE WHEN regexp_full_match(trim(date_of_birth, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(date_of_birth, ' '), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(date_of_birth, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(date_of_birth, ' '), '%m/%d/%Y') AS DATE) WHEN regexp_full_match(trim(date_of_birth, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(date_of_birth, ' '), '%d-%b-%Y') AS DATE) END AS date_of_birth,
         trim(contact_number, ' ') AS contact_number,
         trim(address, ' ') AS address,
         CASE WHEN regexp_full_match(trim(registration_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(registration_date, ' '), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(registration_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(registration_date, ' '), '%m/%d/%Y') AS DATE) WHEN regexp_full_match(trim(registration_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(registration_date, ' '), '%d-%b-%Y') AS DATE) END AS registration_date,
         trim(insurance_provider, ' ') AS insurance_provider,
         trim(insurance_number, ' ') AS insurance_number,
         lower(trim(email, ' ')) AS email
  FROM ranked_patients WHERE rn = 1
),
ranked_doctors AS (
  SELECT *, row_number() OVER (PARTITION BY doctor_id ORDER BY _loaded_at DESC, first_name ASC NULLS LAST, last_name ASC NULLS LAST, specialization ASC NULLS LAST, phone_number ASC NULLS LAST, years_experience ASC NULLS LAST, hospital_branch ASC NULLS LAST, email ASC NULLS LAST, _source_file ASC NULLS LAST) AS rn
  FROM raw_doctors WHERE doctor_id IS NOT NULL
),
stg_doctors AS (
  SELECT trim(doctor_id, ' ') AS doctor_id,
         array_to_string(list_transform(regexp_extract_all(lower(trim(first_name, ' ')), '[\pL\pN'']+|[^\pL\pN'']+'), lambda t: CASE WHEN regexp_matches(t, '^[\pL\pN'']') THEN upper(substring(t, 1, 1)) || substring(t, 2) ELSE t END), '') AS first_name,
         array_to_string(list_transform(regexp_extract_all(lower(trim(last_name, ' ')), '[\pL\pN'']+|[^\pL\pN'']+'), lambda t: CASE WHEN regexp_matches(t, '^[\pL\pN'']') THEN upper(substring(t, 1, 1)) || substring(t, 2) ELSE t END), '') AS last_name,
         trim(specialization, ' ') AS specialization,
         trim(phone_number, ' ') AS phone_number,
         CASE WHEN regexp_full_match(trim(years_experience, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(trim(years_experience, ' ') AS DECIMAL(38,0)) AS INTEGER) END AS years_experience,
         trim(hospital_branch, ' ') AS hospital_branch,
         lower(trim(email, ' ')) AS email
  FROM ranked_doctors WHERE rn = 1
),
ranked_appointments AS (
  SELECT *, row_number() OVER (PARTITION BY appointment_id ORDER BY _loaded_at DESC, patient_id ASC NULLS LAST, doctor_id ASC NULLS LAST, appointment_date ASC NULLS LAST, appointment_time ASC NULLS LAST, reason_for_visit ASC NULLS LAST, status ASC NULLS LAST, _source_file ASC NULLS LAST) AS rn
  FROM raw_appointments WHERE appointment_id IS NOT NULL
),
stg_appointments AS (
  SELECT trim(appointment_id, ' ') AS appointment_id,
         trim(patient_id, ' ') AS patient_id,
         trim(doctor_id, ' ') AS doctor_id,
         CASE WHEN regexp_full_match(trim(appointment_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(appointment_date, ' '), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(appointment_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(appointment_date, ' '), '%m/%d/%Y') AS DATE) WHEN regexp_full_match(trim(appointment_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(appointment_date, ' '), '%d-%b-%Y') AS DATE) END AS appointment_date,
         CASE WHEN regexp_matches(trim(appointment_time, ' '), '^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?$') THEN lpad(regexp_extract(trim(appointment_time, ' '), '^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?$', 1), 2, '0') || ':' || regexp_extract(trim(appointment_time, ' '), '^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?$', 2) || ':' || coalesce(nullif(regexp_extract(trim(appointment_time, ' '), '^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?$', 4), ''), '00') END AS appointment_time,
         trim(reason_for_visit, ' ') AS reason_for_visit,
         trim(status, ' ') AS status
  FROM ranked_appointments WHERE rn = 1
),
ranked_treatments AS (
  SELECT *, row_number() OVER (PARTITION BY treatment_id ORDER BY _loaded_at DESC, appointment_id ASC NULLS LAST, treatment_type ASC NULLS LAST, description ASC NULLS LAST, cost ASC NULLS LAST, treatment_date ASC NULLS LAST, _source_file ASC NULLS LAST) AS rn
  FROM raw_treatments WHERE treatment_id IS NOT NULL
),
stg_treatments AS (
  SELECT trim(treatment_id, ' ') AS treatment_id,
         trim(appointment_id, ' ') AS appointment_id,
         trim(treatment_type, ' ') AS treatment_type,
         trim(description, ' ') AS description,
         CASE WHEN regexp_full_match(trim(cost, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(cost, ' ') AS DECIMAL(12,2)) END AS cost,
         CASE WHEN regexp_full_match(trim(treatment_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(treatment_date, ' '), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(treatment_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(treatment_date, ' '), '%m/%d/%Y') AS DATE) WHEN regexp_full_match(trim(treatment_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(treatment_date, ' '), '%d-%b-%Y') AS DATE) END AS treatment_date
  FROM ranked_treatments WHERE rn = 1
),
ranked_billing AS (
  SELECT *, row_number() OVER (PARTITION BY bill_id ORDER BY _loaded_at DESC, patient_id ASC NULLS LAST, treatment_id ASC NULLS LAST, bill_date ASC NULLS LAST, amount ASC NULLS LAST, payment_method ASC NULLS LAST, payment_status ASC NULLS LAST, _source_file ASC NULLS LAST) AS rn
  FROM raw_billing WHERE bill_id IS NOT NULL
),
stg_billing AS (
  SELECT trim(bill_id, ' ') AS bill_id,
         trim(patient_id, ' ') AS patient_id,
         trim(treatment_id, ' ') AS treatment_id,
         CASE WHEN regexp_full_match(trim(bill_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(bill_date, ' '), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(bill_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(bill_date, ' '), '%m/%d/%Y') AS DATE) WHEN regexp_full_match(trim(bill_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(bill_date, ' '), '%d-%b-%Y') AS DATE) END AS bill_date,
         CASE WHEN regexp_full_match(trim(amount, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(12,2)) END AS amount,
         trim(payment_method, ' ') AS payment_method,
         trim(payment_status, ' ') AS payment_status
  FROM ranked_billing WHERE rn = 1
),
dim_patient AS (
  SELECT patient_id, first_name, last_name,
         CASE WHEN first_name IS NULL OR last_name IS NULL THEN NULL ELSE first_name || ' ' || last_name END AS full_name,
         gender, date_of_birth,
         CAST(year(DATE '2026-06-20') - year(date_of_birth) AS INTEGER) AS age,
         address, contact_number, email, insurance_provider, insurance_number, registration_date
  FROM stg_patients
),
dim_doctor AS (
  SELECT doctor_id, first_name, last_name,
         CASE WHEN first_name IS NULL OR last_name IS NULL THEN NULL ELSE first_name || ' ' || last_name END AS full_name,
         specialization, hospital_branch, years_experience, phone_number, email
  FROM stg_doctors
),
date_range AS (
  SELECT min(d) AS lo, max(d) AS hi FROM (
    SELECT appointment_date AS d FROM stg_appointments
    UNION ALL SELECT treatment_date FROM stg_treatments
    UNION ALL SELECT bill_date FROM stg_billing
    UNION ALL SELECT registration_date FROM stg_patients)
),
dim_date AS (
  SELECT date_key,
         CAST(year(date_key) AS INTEGER) AS year,
         CAST(quarter(date_key) AS INTEGER) AS quarter,
         CAST(month(date_key) AS INTEGER) AS month,
         strftime(date_key, '%b') AS month_name,
         CAST(day(date_key) AS INTEGER) AS day_of_month,
         CAST(dayofweek(date_key) AS INTEGER) AS day_of_week,
         strftime(date_key, '%a') AS day_name,
         CAST(weekofyear(date_key) AS INTEGER) AS week_of_year,
         dayofweek(date_key) IN (0, 6) AS is_weekend
  FROM (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_key
        FROM date_range WHERE lo IS NOT NULL AND hi IS NOT NULL)
),
fct_appointments AS (
  SELECT appointment_id, patient_id, doctor_id, appointment_date AS date_key,
         appointment_time, reason_for_visit, status,
         CASE WHEN status = 'Completed' THEN 1 ELSE 0 END AS is_completed,
         CASE WHEN status = 'No-show' THEN 1 ELSE 0 END AS is_no_show,
         CASE WHEN status = 'Cancelled' THEN 1 ELSE 0 END AS is_cancelled,
         1 AS appointment_count
  FROM stg_appointments
),
fct_treatments AS (
  SELECT t.treatment_id, t.appointment_id, a.patient_id, a.doctor_id,
         t.treatment_date AS date_key, t.treatment_type, t.description, t.cost
  FROM stg_treatments t
  LEFT JOIN stg_appointments a ON t.appointment_id = a.appointment_id
),
fct_billing AS (
  SELECT bill_id, patient_id, treatment_id, bill_date AS date_key, amount,
         payment_method, payment_status,
         CASE WHEN payment_status = 'Paid' THEN amount ELSE CAST(0 AS DECIMAL(12,2)) END AS amount_paid,
         CASE WHEN payment_status = 'Pending' THEN amount ELSE CAST(0 AS DECIMAL(12,2)) END AS amount_pending,
         CASE WHEN payment_status = 'Failed' THEN amount ELSE CAST(0 AS DECIMAL(12,2)) END AS amount_failed
  FROM stg_billing
)
