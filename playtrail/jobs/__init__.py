"""Batch jobs that write output: reports, exports and log table maintenance."""
