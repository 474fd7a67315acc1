"""Runnable jobs: each function takes a session and a data folder holding the stored tables,
reads what it needs with the declared schemas and returns the job's result as a DataFrame."""
