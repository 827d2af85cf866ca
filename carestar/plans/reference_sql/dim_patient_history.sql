, ranked_loads AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id, _loaded_at ORDER BY first_name ASC NULLS LAST, last_name ASC NULLS LAST, gender ASC NULLS LAST, date_of_birth ASC NULLS LAST, contact_number ASC NULLS LAST, address ASC NULLS LAST, registration_date ASC NULLS LAST, insurance_provider ASC NULLS LAST, insurance_number ASC NULLS LAST, email ASC NULLS LAST, _source_file ASC NULLS LAST) AS rn
  FROM raw_patients WHERE patient_id IS NOT NULL)
, loads AS (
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
         lower(trim(email, ' ')) AS email,
         patient_id AS raw_id, _loaded_at
  FROM ranked_loads WHERE rn = 1)
, compared AS (
  SELECT *, to_json([patient_id, first_name, last_name, gender, CAST(date_of_birth AS VARCHAR), contact_number, address, CAST(registration_date AS VARCHAR), insurance_provider, insurance_number, email]) AS details, lag(to_json([patient_id, first_name, last_name, gender, CAST(date_of_birth AS VARCHAR), contact_number, address, CAST(registration_date AS VARCHAR), insurance_provider, insurance_number, email])) OVER (PARTITION BY raw_id ORDER BY _loaded_at) AS earlier
  FROM loads)
SELECT patient_id, first_name, last_name, gender, date_of_birth, contact_number, address, registration_date,
       insurance_provider, insurance_number, email, _loaded_at AS valid_from,
       lead(_loaded_at) OVER (PARTITION BY raw_id ORDER BY _loaded_at) AS valid_to,
       lead(_loaded_at) OVER (PARTITION BY raw_id ORDER BY _loaded_at) IS NULL AS is_current
FROM compared WHERE earlier IS NULL OR details <> earlier
