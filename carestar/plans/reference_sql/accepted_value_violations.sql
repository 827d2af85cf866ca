
-- Values outside the accepted lists.
SELECT * FROM (
SELECT 'stg_appointments' AS model, 'status' AS column_name, status AS value, count(*) AS rows FROM stg_appointments WHERE status IS NOT NULL AND status NOT IN ('Scheduled', 'Completed', 'Cancelled', 'No-show') GROUP BY status
UNION ALL
SELECT 'stg_billing' AS model, 'payment_method' AS column_name, payment_method AS value, count(*) AS rows FROM stg_billing WHERE payment_method IS NOT NULL AND payment_method NOT IN ('Credit Card', 'Insurance', 'Cash') GROUP BY payment_method
UNION ALL
SELECT 'stg_billing' AS model, 'payment_status' AS column_name, payment_status AS value, count(*) AS rows FROM stg_billing WHERE payment_status IS NOT NULL AND payment_status NOT IN ('Paid', 'Pending', 'Failed') GROUP BY payment_status
)
