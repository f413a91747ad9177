FROM dated_transactions WHERE status = 'Refunded'
