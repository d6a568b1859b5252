"""Structured Streaming jobs over landed documents and raw responses.

Every job is a file stream read with an explicit schema and processed in
``foreachBatch``.  Each micro-batch writes its results to its own
``stream=<id>/epoch=<n>`` folder (overwritten if the batch is retried) and reads
state only from earlier epochs and other streams, so a query restarted from its
checkpoint neither repeats nor loses rows, and one started with a new checkpoint
adds to what earlier ones wrote.  A landed document is a whole snapshot, so no
watermark or per-key state store is needed; repeated snapshots are
recognised against earlier epochs' outputs.
"""
