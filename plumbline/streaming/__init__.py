"""Streaming jobs that update stored tables as requests, actions, snapshots and reports arrive.

No watermarks are set: actions can arrive days late and snapshots weeks late, and none may be dropped.
Each micro-batch is a single idempotent commit, so restarts cause no data loss or duplicates.
"""
