"""General-purpose, skew-resistant DataFrame operators that Spark does not provide."""
