"""Models built on the gold features. They are fitted with Spark, and only their parameters are persisted."""
