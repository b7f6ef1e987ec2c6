"""Models trained on transactions and verdicts."""
