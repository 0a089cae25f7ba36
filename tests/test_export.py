from tests.conftest import data_root, duck
from viewership.plans import export
from viewership.sources import tables


def test_export_counts_match_sql(spark):
    root = data_root("odd")
    got = {r.table: (r.written, r.rejected) for r in export.export_counts(
        tables.loads(spark, root), tables.history(spark, root), tables.latest(spark, root)).collect()}
    con = duck(root)
    stored = ("ts IS NOT NULL AND source IN ('icecast','rtmp','youtube','hls') "
              "AND method IN ('ip','uid','ip+uid','live') AND stream IS NOT NULL AND length(stream) <= 16 "
              "AND viewers BETWEEN -32768 AND 32767")
    want = {}
    for name, table, valid, key in [
        ("hls_pl_loads", "playlist_loads",
         "ts IS NOT NULL AND ip IS NOT NULL AND uid IS NOT NULL AND stream IS NOT NULL "
         "AND length(ip) <= 45 AND length(stream) <= 10", "ts, ip, uid, stream"),
        ("viewcount", "count_history", stored, "ts, source, stream, method"),
        ("viewers_latest", "latest_values", stored, "source, stream, method")]:
        total = con.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
        written = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table} WHERE {valid})").fetchone()[0]
        want[name] = (written, total - written)
    assert got == want
    assert got["viewcount"][1] > 0
