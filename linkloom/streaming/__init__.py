"""Structured Streaming jobs that keep sink tables up to date.

Each job stores its checkpoint and tables in one `folder`. When restarted on the same folder, it
resumes with exactly-once semantics. By default it processes all available input and then stops;
set `every` to a trigger interval, such as "5 minutes", to keep it running.
"""
