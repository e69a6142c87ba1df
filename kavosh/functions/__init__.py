"""Column expressions shared by the jobs: text cleaning, numbers, tokens."""
