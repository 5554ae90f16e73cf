"""Batch jobs: each reads its inputs, runs the operators and writes its results to the given paths."""
