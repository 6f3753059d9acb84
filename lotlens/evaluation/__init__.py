"""Quality and confidence reports over tables of held-out class probabilities."""
