"""Batch jobs that write output: reports, imports and maintenance of the stored log."""
