"""Check flags as Spark Column expressions."""
