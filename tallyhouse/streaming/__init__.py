"""Structured Streaming jobs.

Each job takes its input streams and a ``target`` folder, which holds both its output tables and
its checkpoint, and returns the started query. Restarting a job with the same target resumes from
the checkpoint. Without an ``interval`` the job processes all available data and stops; with one,
such as ``"5 minutes"``, it keeps running on a processing-time trigger.
"""
