"""Runs and jobs: shared intermediate results, named queries and batch jobs that write tables."""
