"""Storage for intermediate tables and job results."""
