"""Column expressions shared by operators: timestamps, durations and text."""
