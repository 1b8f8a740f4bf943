"""Batch jobs that chain operators to transform input tables into published results."""
