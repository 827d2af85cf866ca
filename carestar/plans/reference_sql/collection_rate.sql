
-- Collected and failed shares of the billed amount.
SELECT billed, paid, failed, paid::DOUBLE / nullif(billed, 0)::DOUBLE AS collection_rate, failed::DOUBLE / nullif(billed, 0)::DOUBLE AS failure_rate FROM (SELECT CAST(sum(amount) AS DECIMAL(22,2)) AS billed, CAST(sum(amount_paid) AS DECIMAL(22,2)) AS paid, CAST(sum(amount_failed) AS DECIMAL(22,2)) AS failed FROM fct_billing)
