"""Structured Streaming jobs that incrementally update stored tables.

Rows can arrive arbitrarily late and none may be dropped, so there is no watermark. State is kept in
published tables instead of a state store, so it commits atomically with the results and can be
queried.
"""
