FROM transaction_corrections
