"""Incremental jobs: Structured Streaming over arriving files, and refreshes of stored summaries.

Streams read landed files with the file source and write through
``foreachBatch`` into a ``TableStore``.  Each micro-batch commits its rows
and its batch id in one change-log entry; a batch replayed after a restart
finds its id already logged and is skipped, so output is exactly once.
"""
