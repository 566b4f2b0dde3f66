"""Brute-force reference implementations of all jobs: plain Python, per message, no library code."""
