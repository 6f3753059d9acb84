"""Training, persistence and scoring for linear and boosted classifiers of the current label."""
