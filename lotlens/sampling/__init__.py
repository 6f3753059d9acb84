"""Seeded splits, folds and exact-size samples that are independent of row order."""
