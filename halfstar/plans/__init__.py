"""End-to-end batch jobs that read input directories and write results."""
