"""Structured Streaming jobs.

A job function takes a ``StreamJob`` and a streaming DataFrame, starts its queries in the job, and
returns the table they update. Restarting it on the same directory resumes where it stopped.
"""
