import pytest

from tests.conftest import data_root, rows_of_spark
from viewership.plans import hls, runs, tables


@pytest.mark.parametrize("stored,pure", [
    (runs.retention_store_job, hls.retention_job),
    (runs.hls_latest_replace_store_job, hls.latest_replace_job),
    (runs.upsert_max_store_job, tables.upsert_max_job),
    (runs.upsert_replace_store_job, tables.upsert_replace_job),
    (runs.history_append_store_job, tables.history_append_job),
    (runs.history_backfill_store_job, tables.history_backfill_job),
    (runs.latest_replace_store_job, tables.latest_replace_job),
    (runs.latest_rebuild_store_job, tables.latest_rebuild_job),
])
def test_stored_equals_computed(spark, stored, pure):
    root = data_root("odd")
    assert rows_of_spark(stored(spark, root)) == rows_of_spark(pure(spark, root))


def test_replayed_history_counts_loads_once(spark, small_root):
    """Merging reads the minute counts several times; the load log must not be read again each time."""
    history = tables.history_backfill_job(spark, small_root)
    assert not [f for f in history.inputFiles() if "playlist_loads" in f]
