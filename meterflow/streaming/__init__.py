"""Structured Streaming versions of the curate job, its audit, gap alerts and monthly sums.

Every stream reads whole files from a file source (each file is picked up
once and recorded in the stream's checkpoint) and writes through
``foreachBatch`` into outputs keyed by source file or batch id, so a batch
replayed after a failure overwrites its own output instead of doubling it.
"""
