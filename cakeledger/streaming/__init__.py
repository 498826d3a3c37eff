"""Incremental loads with Structured Streaming.

Landed pages arrive as files in a landing folder and are read with
``readStream``.  Each micro-batch is applied with ``foreachBatch``: a new version of
the target table is written under the batch id and then committed with a marker, so
a redelivered batch is skipped, and the stream checkpoint lets a stopped query
resume where it left off.  No watermark is set: a late page must still load.
"""
