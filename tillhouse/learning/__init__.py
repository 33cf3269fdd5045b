"""Models trained on silver tables. Predictions use only pre-cutoff data to avoid leakage."""
