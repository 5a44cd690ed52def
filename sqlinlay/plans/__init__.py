"""End-to-end batch jobs that run operators and commit their outputs to a store atomically."""
