"""Cost and activity reports over a compute platform's usage tables."""
