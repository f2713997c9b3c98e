"""Test helpers: landing table builders, row comparisons and pure-Python reference implementations."""
