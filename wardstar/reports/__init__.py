"""Business reports.

A report is a function of the source tables or of a `Star`. Beside each stands an entry point that
takes a session and the folder of the extracts.
"""
