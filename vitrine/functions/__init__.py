"""Column expressions shared by the jobs: text, dates, numbers and value domains."""
