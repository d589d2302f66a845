"""Features, training, scoring and backtests for the cycle-time and breakdown-risk models."""
