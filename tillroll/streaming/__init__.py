"""Structured Streaming jobs over the live invoice feed and the scoring requests.

Rerunning a job with the same output folder resumes it from its checkpoint.
"""
