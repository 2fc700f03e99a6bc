"""Structured Streaming jobs on the change feed.

Every job is a function that takes an inbox and a store. It processes the records delivered since its last
run, commits each micro-batch to the store exactly once, and returns; schedule it as often as needed.
"""
