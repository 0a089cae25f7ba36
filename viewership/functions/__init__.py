"""Column expressions used inside the operators; all run JVM-side."""

from viewership.functions.columns import (
    as_integer, is_playlist_path, metric_line, mount_of, strip_ws, valid_load,
)
