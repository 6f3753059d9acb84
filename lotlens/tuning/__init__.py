"""Parameter grids, resumable hyperparameter searches and storage for the best parameters."""
