"""Structured Streaming versions of the order jobs.

Raw documents arrive as a stream (one micro-batch per load). The jobs keep
their state as tables written per micro-batch, so a restart from the
stream's checkpoint replays at most the last micro-batch, which overwrites
its own output instead of applying anything twice.
"""
