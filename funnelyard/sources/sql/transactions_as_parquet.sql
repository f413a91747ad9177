FROM dated_transactions
