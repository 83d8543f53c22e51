"""Naive single-machine reference implementations of jobs that cannot be expressed in SQL."""
