SELECT run_id, COLUMNS('^true_|^false_'), round(COLUMNS('^precision|^recall|^f1') + 1e-12, 4)
FROM $threshold_sweep
WHERE threshold_pct = 50
