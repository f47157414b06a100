"""Column expressions shared by the jobs: wall-clock parsing, calendar labels, rounding."""
