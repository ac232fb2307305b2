"""Batch jobs that read an input, quarantine invalid rows and publish a result.

Each job returns the `Version` it published under `output` (see `sources.outputs`). Rejected
rows are written unchanged to that version's `quarantine` table, with the reason in `problem`.
"""
