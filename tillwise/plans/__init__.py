"""Batch jobs that chain the operators and save their results."""
