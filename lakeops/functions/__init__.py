"""Column expressions shared by the jobs (dates, display text, JSON types)."""
