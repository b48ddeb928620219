"""Structured Streaming loads over feed files arriving in a folder.

Every stream keeps its progress in a checkpoint folder, so a restart resumes with the
files not yet processed. Sinks write each micro-batch with partition-replacing or keyed
overwrites, so a micro-batch replayed after a failure replaces its own earlier output
instead of adding to it.
"""
