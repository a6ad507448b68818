"""Batch jobs that read an input directory, run operators and write to an output root."""
