"""Row-level transformations implemented as composable Spark SQL expressions."""
