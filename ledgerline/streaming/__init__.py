"""Structured Streaming versions of the staging, alert and report jobs.

Each stream keeps its progress (source offsets and operator state) in a
checkpoint folder and writes through ``foreachBatch`` into a batch log: one
sub-folder per micro-batch id, overwritten as a whole, so a batch replayed
after a failure replaces its own output instead of adding to it.  The
current table is resolved from the log when read.
"""
