
-- Bills and amount per payment status with shares.
SELECT payment_status, count(*) AS bills, CAST(sum(amount) AS DECIMAL(22,2)) AS amount, count(*)::DOUBLE / sum(count(*)) OVER () AS bill_share, sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (), 0)::DOUBLE AS amount_share FROM fct_billing GROUP BY payment_status
