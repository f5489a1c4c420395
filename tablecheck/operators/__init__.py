"""DataFrame operators: rule evaluation, relational checks, catalog and history."""
