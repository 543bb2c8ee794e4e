"""Structured Streaming jobs.

Phones upload hours or days late, so these jobs don't use watermarks. Each job keeps its state
alongside its results in a ``Store``, which commits each micro-batch atomically.
"""
