"""Single-machine reference implementations, written for clarity, to test jobs that cannot be expressed in SQL."""
