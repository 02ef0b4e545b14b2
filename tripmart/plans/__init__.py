"""Batch jobs that build and refresh the analytic model."""
