SELECT * FROM $merchant_profile WHERE merchant_id IS NOT NULL
