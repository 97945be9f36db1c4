"""Structured Streaming jobs built from the batch operators.

Every job keeps its source position in a Spark checkpoint and writes each micro-batch attempt's
output into its own ``batch=<id>/attempt=<token>`` folder before writing that attempt's commit
marker.  A replayed batch (same id) writes a new attempt instead of replacing anything, readers use
a committed attempt, and the next batch builds on the last committed snapshot, so a restart
neither loses nor repeats work.
"""
