"""Training, evaluation and scoring for the fraud classifier."""
