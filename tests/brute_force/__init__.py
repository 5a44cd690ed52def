"""Naive single-machine reference implementations of the jobs, used to verify the Spark results."""
