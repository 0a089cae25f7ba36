"""Jobs over landed tables: each takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the landed Parquet tables. Run parameters
(tick, as_of, method, ...) default to ``viewership.config.DEFAULTS`` and can
be passed explicitly.
"""
