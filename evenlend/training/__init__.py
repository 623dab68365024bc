"""Training and tuning for the four model families. All fits within a family share scans of the training data."""
