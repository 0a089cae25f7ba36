"""Structured Streaming jobs: the same operators, fed by file streams and
applied per micro-batch with ``foreachBatch`` into the table store."""
