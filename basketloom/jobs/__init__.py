"""Batch jobs that read and write tables. Each retraining stage takes a ``Workspace`` and returns a report."""
