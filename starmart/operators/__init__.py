"""DataFrame -> DataFrame operators: staging, models, checks, constraints and repairs."""
