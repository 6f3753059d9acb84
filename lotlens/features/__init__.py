"""Model features derived from the labelled panel and the sales."""
