"""Helpers for the DuckDB statements that state what some jobs return."""


def naive_utc(sql: str, *columns: str) -> str:
    """Wraps a statement so the named TIMESTAMPTZ columns come out as naive
    UTC timestamps, the way Spark hands back TIMESTAMP values in a UTC
    session."""
    repl = ", ".join(f"{c} AT TIME ZONE 'UTC' AS {c}" for c in columns)
    return f"SELECT * REPLACE ({repl}) FROM (\n{sql}\n)"
