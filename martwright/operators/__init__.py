"""Domain-agnostic DataFrame operators used to build the jobs in ``plans``."""
