"""Test data builders and slow but simple single-machine reference implementations of the jobs."""
