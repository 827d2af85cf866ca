, details AS (
  SELECT DISTINCT patient_id, full_name, kind, value FROM (
    SELECT patient_id, full_name, 'born' AS kind, CAST(date_of_birth AS VARCHAR) AS value FROM dim_patient
    UNION ALL SELECT patient_id, full_name, 'phone', regexp_replace(contact_number, '[^0-9]', '', 'g') FROM dim_patient
    UNION ALL SELECT patient_id, full_name, 'email', email FROM dim_patient
    UNION ALL SELECT patient_id, full_name, 'insurance', insurance_number FROM dim_patient)
  WHERE patient_id IS NOT NULL AND trim(full_name) != '' AND trim(value) != '')
, matches AS (
  SELECT DISTINCT x.patient_id AS a, y.patient_id AS b
  FROM details x JOIN details y USING (full_name, kind, value) WHERE x.patient_id != y.patient_id)
, reached AS (
  WITH RECURSIVE walk AS (
    SELECT a AS origin, b AS reachable FROM matches
    UNION SELECT w.origin, m.b FROM walk w JOIN matches m ON m.a = w.reachable)
  SELECT origin, reachable FROM walk)
SELECT origin AS patient_id, min(reachable) AS person_id, count(DISTINCT reachable) AS registrations FROM reached GROUP BY origin
