"""Structured Streaming versions of the analyses, restartable from checkpoints.

Every query keeps its progress (source offsets and operator state) in a
checkpoint folder and writes results so that re-running a micro-batch after a
failure replaces that batch's output instead of adding to it.
"""
