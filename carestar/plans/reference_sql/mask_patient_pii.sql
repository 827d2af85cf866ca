
-- Patient dimension with contact and insurance details masked.
SELECT patient_id, first_name, last_name, full_name, gender, date_of_birth, age, regexp_replace(regexp_replace(regexp_replace(address, '\p{Lu}', 'X', 'g'), '\p{Ll}', 'x', 'g'), '\p{Nd}', 'n', 'g') AS address, regexp_replace(regexp_replace(regexp_replace(contact_number, '\p{Lu}', 'X', 'g'), '\p{Ll}', 'x', 'g'), '\p{Nd}', 'n', 'g') AS contact_number, regexp_replace(regexp_replace(regexp_replace(email, '\p{Lu}', 'X', 'g'), '\p{Ll}', 'x', 'g'), '\p{Nd}', 'n', 'g') AS email, insurance_provider, regexp_replace(regexp_replace(regexp_replace(insurance_number, '\p{Lu}', 'X', 'g'), '\p{Ll}', 'x', 'g'), '\p{Nd}', 'n', 'g') AS insurance_number, registration_date FROM dim_patient
