SELECT * FROM payment_reconciliation ORDER BY abs(difference) DESC, date LIMIT 15
