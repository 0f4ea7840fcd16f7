"""Table operations with no built-in Spark equivalent."""
