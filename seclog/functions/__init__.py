"""Column expressions shared by the jobs: log patterns, time arithmetic, alert fields."""
