SELECT transaction_date AS as_typed, count(*) AS row_count, parsed AS read_as
FROM campaign_transactions LEFT JOIN typed_dates ON typed = transaction_date GROUP BY 1, 3
