FROM campaign_events WHERE converted
