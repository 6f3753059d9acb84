"""Storage for intermediate tables, small documents and incrementally updated tables."""
