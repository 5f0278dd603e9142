"""Structured Streaming variants of the checker's jobs.

Every stream writes through ``foreachBatch`` into a :class:`TableStore`
table and records the stream's batch id in the same commit as the data.  A
batch replayed after a failure or a restart finds its id committed and is
skipped, so each sink receives every source row exactly once; progress
itself is kept in the stream's checkpoint folder.
"""
