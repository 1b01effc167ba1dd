SELECT * EXCLUDE (loaded_at, rejection_reason) FROM screened_campaign_spend WHERE rejection_reason IS NULL
