-- A full rebuild, with the delivery loaded last.
WITH transactions_raw AS $history_with_delivery
SELECT * FROM $gold_features
