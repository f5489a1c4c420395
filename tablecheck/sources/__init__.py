"""Reading tables, configuration and run history."""
