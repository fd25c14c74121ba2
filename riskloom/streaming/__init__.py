"""Structured Streaming jobs that keep tables up to date and restart without losing or duplicating rows.

Each module provides job classes, whose ``start`` method runs the job continuously, and functions that
run a job over all available data in a directory of extracts and return its output table.
"""
