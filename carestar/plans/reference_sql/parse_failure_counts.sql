
-- Typed values that staging could not parse, per column.
SELECT * FROM (
SELECT 'stg_patients' AS table_name, 'date_of_birth' AS column_name, count(*) FILTER (WHERE date_of_birth IS NOT NULL AND (CASE WHEN regexp_full_match(trim(date_of_birth, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(date_of_birth, ' '), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(date_of_birth, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(date_of_birth, ' '), '%m/%d/%Y') AS DATE) WHEN regexp_full_match(trim(date_of_birth, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(date_of_birth, ' '), '%d-%b-%Y') AS DATE) END) IS NULL) AS failures, count(*) AS rows, count(*) FILTER (WHERE date_of_birth IS NOT NULL AND (CASE WHEN regexp_full_match(trim(date_of_birth, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(date_of_birth, ' '), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(date_of_birth, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(date_of_birth, ' '), '%m/%d/%Y') AS DATE) WHEN regexp_full_match(trim(date_of_birth, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(date_of_birth, ' '), '%d-%b-%Y') AS DATE) END) IS NULL)::DOUBLE / nullif(count(*), 0) AS failure_rate FROM ranked_patients WHERE rn = 1
UNION ALL
SELECT 'stg_patients' AS table_name, 'registration_date' AS column_name, count(*) FILTER (WHERE registration_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(registration_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(registration_date, ' '), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(registration_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(registration_date, ' '), '%m/%d/%Y') AS DATE) WHEN regexp_full_match(trim(registration_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(registration_date, ' '), '%d-%b-%Y') AS DATE) END) IS NULL) AS failures, count(*) AS rows, count(*) FILTER (WHERE registration_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(registration_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(registration_date, ' '), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(registration_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(registration_date, ' '), '%m/%d/%Y') AS DATE) WHEN regexp_full_match(trim(registration_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(registration_date, ' '), '%d-%b-%Y') AS DATE) END) IS NULL)::DOUBLE / nullif(count(*), 0) AS failure_rate FROM ranked_patients WHERE rn = 1
UNION ALL
SELECT 'stg_doctors' AS table_name, 'years_experience' AS column_name, count(*) FILTER (WHERE years_experience IS NOT NULL AND (CASE WHEN regexp_full_match(trim(years_experience, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(trim(years_experience, ' ') AS DECIMAL(38,0)) AS INTEGER) END) IS NULL) AS failures, count(*) AS rows, count(*) FILTER (WHERE years_experience IS NOT NULL AND (CASE WHEN regexp_full_match(trim(years_experience, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(trim(years_experience, ' ') AS DECIMAL(38,0)) AS INTEGER) END) IS NULL)::DOUBLE / nullif(count(*), 0) AS failure_rate FROM ranked_doctors WHERE rn = 1
UNION ALL
SELECT 'stg_appointments' AS table_name, 'appointment_date' AS column_name, count(*) FILTER (WHERE appointment_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(appointment_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(appointment_date, ' '), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(appointment_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(appointment_date, ' '), '%m/%d/%Y') AS DATE) WHEN regexp_full_match(trim(appointment_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(appointment_date, ' '), '%d-%b-%Y') AS DATE) END) IS NULL) AS failures, count(*) AS rows, count(*) FILTER (WHERE appointment_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(appointment_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(appointment_date, ' '), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(appointment_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(appointment_date, ' '), '%m/%d/%Y') AS DATE) WHEN regexp_full_match(trim(appointment_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(appointment_date, ' '), '%d-%b-%Y') AS DATE) END) IS NULL)::DOUBLE / nullif(count(*), 0) AS failure_rate FROM ranked_appointments WHERE rn = 1
UNION ALL
SELECT 'stg_appointments' AS table_name, 'appointment_time' AS column_name, count(*) FILTER (WHERE appointment_time IS NOT NULL AND (CASE WHEN regexp_matches(trim(appointment_time, ' '), '^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?$') THEN lpad(regexp_extract(trim(appointment_time, ' '), '^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?$', 1), 2, '0') || ':' || regexp_extract(trim(appointment_time, ' '), '^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?$', 2) || ':' || coalesce(nullif(regexp_extract(trim(appointment_time, ' '), '^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?$', 4), ''), '00') END) IS NULL) AS failures, count(*) AS rows, count(*) FILTER (WHERE appointment_time IS NOT NULL AND (CASE WHEN regexp_matches(trim(appointment_time, ' '), '^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?$') THEN lpad(regexp_extract(trim(appointment_time, ' '), '^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?$', 1), 2, '0') || ':' || regexp_extract(trim(appointment_time, ' '), '^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?$', 2) || ':' || coalesce(nullif(regexp_extract(trim(appointment_time, ' '), '^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?$', 4), ''), '00') END) IS NULL)::DOUBLE / nullif(count(*), 0) AS failure_rate FROM ranked_appointments WHERE rn = 1
UNION ALL
SELECT 'stg_treatments' AS table_name, 'cost' AS column_name, count(*) FILTER (WHERE cost IS NOT NULL AND (CASE WHEN regexp_full_match(trim(cost, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(cost, ' ') AS DECIMAL(12,2)) END) IS NULL) AS failures, count(*) AS rows, count(*) FILTER (WHERE cost IS NOT NULL AND (CASE WHEN regexp_full_match(trim(cost, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(cost, ' ') AS DECIMAL(12,2)) END) IS NULL)::DOUBLE / nullif(count(*), 0) AS failure_rate FROM ranked_treatments WHERE rn = 1
UNION ALL
SELECT 'stg_treatments' AS table_name, 'treatment_date' AS column_name, count(*) FILTER (WHERE treatment_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(treatment_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(treatment_date, ' '), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(treatment_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(treatment_date, ' '), '%m/%d/%Y') AS DATE) WHEN regexp_full_match(trim(treatment_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(treatment_date, ' '), '%d-%b-%Y') AS DATE) END) IS NULL) AS failures, count(*) AS rows, count(*) FILTER (WHERE treatment_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(treatment_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(treatment_date, ' '), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(treatment_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(treatment_date, ' '), '%m/%d/%Y') AS DATE) WHEN regexp_full_match(trim(treatment_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(treatment_date, ' '), '%d-%b-%Y') AS DATE) END) IS NULL)::DOUBLE / nullif(count(*), 0) AS failure_rate FROM ranked_treatments WHERE rn = 1
UNION ALL
SELECT 'stg_billing' AS table_name, 'bill_date' AS column_name, count(*) FILTER (WHERE bill_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(bill_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(bill_date, ' '), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(bill_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(bill_date, ' '), '%m/%d/%Y') AS DATE) WHEN regexp_full_match(trim(bill_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(bill_date, ' '), '%d-%b-%Y') AS DATE) END) IS NULL) AS failures, count(*) AS rows, count(*) FILTER (WHERE bill_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(bill_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(bill_date, ' '), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(bill_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(bill_date, ' '), '%m/%d/%Y') AS DATE) WHEN regexp_full_match(trim(bill_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(bill_date, ' '), '%d-%b-%Y') AS DATE) END) IS NULL)::DOUBLE / nullif(count(*), 0) AS failure_rate FROM ranked_billing WHERE rn = 1
UNION ALL
SELECT 'stg_billing' AS table_name, 'amount' AS column_name, count(*) FILTER (WHERE amount IS NOT NULL AND (CASE WHEN regexp_full_match(trim(amount, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(12,2)) END) IS NULL) AS failures, count(*) AS rows, count(*) FILTER (WHERE amount IS NOT NULL AND (CASE WHEN regexp_full_match(trim(amount, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(12,2)) END) IS NULL)::DOUBLE / nullif(count(*), 0) AS failure_rate FROM ranked_billing WHERE rn = 1
)
