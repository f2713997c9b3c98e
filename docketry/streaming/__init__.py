"""Structured Streaming jobs that keep tables up to date as raw data arrives.

Data can arrive days late and must still be included, so watermarks only evict state and never affect results. Results
are independent of arrival order, micro-batch boundaries and restarts.
"""
