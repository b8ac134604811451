"""Python reference implementations of jobs that SQL can't express. Each takes a data folder and returns tuples."""
