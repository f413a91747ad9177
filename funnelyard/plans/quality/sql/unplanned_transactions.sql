FROM dated_transactions ANTI JOIN campaigns USING (campaign_id)
