SELECT
    timestamp::DATE AS txn_date,
    row_number() OVER (PARTITION BY txn_date ORDER BY round(probability, 13) DESC, transaction_id)::INT AS queue_rank,
    transaction_id, user_id, amount, probability
FROM $batch_score_transactions JOIN $silver_clean USING (transaction_id)
QUALIFY queue_rank <= 50
