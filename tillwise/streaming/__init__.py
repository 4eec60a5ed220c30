"""Structured Streaming jobs that incrementally update tables as feed lines and files arrive.

Each line is counted exactly once, however late it or its duplicates arrive, so the jobs use no
watermarks and keep state on disk. Final results are independent of micro-batch boundaries, arrival
order and restarts.
"""
