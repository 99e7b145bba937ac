"""Column expressions and a NumPy helper module that runs on executors."""
