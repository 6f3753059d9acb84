"""Health checks for features, labels, sales coverage and saved models."""
