"""Batch jobs that compose the operators and write their output."""
