
-- Bills and share per payment method.
SELECT payment_method, count(*) AS bills, count(*)::DOUBLE / sum(count(*)) OVER () AS share FROM fct_billing GROUP BY payment_method
