WITH payments AS $silver_clean
SELECT * FROM $payment_features
