"""Small models trained on the debt lists. Each is deterministic and reports its metrics on a holdout set."""
