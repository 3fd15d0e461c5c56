"""Incrementally updated results with exactly-once semantics across restarts.

No watermarks are used, so late-arriving reviews are never dropped.
"""
