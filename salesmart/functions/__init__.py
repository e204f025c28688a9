"""Column expressions shared by the jobs (parsing, normalising, hashing, dates)."""
