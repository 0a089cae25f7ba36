"""Live-stream viewership analytics on Spark.

Counts distinct HLS viewers from playlist-load logs, reads RTMP, Icecast and
video-platform status documents, maintains a viewer history table and a
current-values snapshot, and produces zero-filled monitoring metrics. Every
operator is a DataFrame-to-DataFrame function, so the same code serves a
single per-minute run, a backfill over many runs, and Structured Streaming.
"""

__all__ = ["config", "schemas", "session"]
