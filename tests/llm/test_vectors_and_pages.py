"""Neighbour search, web archives and the whole pipeline. All rows are made up for the tests."""

import hashlib
import os

import numpy as np

import corpus_pipeline
from viewership.llm import nearest, warc
from viewership.llm.perfect_hash import PerfectHash
from viewership.operators.components import connected_components


def test_neighbours_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 24))
    vectors[100:400] = vectors[100]  # more copies than neighbours asked for
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] * 24), (9005, []), (9006, [1.0, 2.0]), (None, [1.0] * 24)]
    table = nearest.usable_vectors(spark.createDataFrame(rows + odd, "i long, v array<double>"), "i", "v")
    found = nearest.nearest(table, table.where("vec_id % 20 = 0"), bucket_rows=200, part_rows=500).toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != query][:20]
        assert group["rank"].tolist() == list(range(1, 21)) and np.allclose(group.score, scores[group.vec_id], rtol=1e-12)
        hits += len(set(best) & set(group.vec_id))
        if 100 <= query < 400:
            assert group.vec_id.tolist() == best
    assert found.query_id.nunique() == 150 and hits >= 0.9 * 20 * 150
    assert nearest.nearest(table.where("false"), table).count() == 0


def test_small_tables_give_all_neighbours_asked_for(spark):
    for rows, size in ((15, 8), (40, 16), (1, 4), (300, 64)):
        vectors = np.random.default_rng(rows).normal(size=(rows, size))
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
        found = nearest.nearest(table, table, part_rows=20).toPandas()
        assert len(found) == rows * min(20, rows - 1)
        if rows <= 21:  # every other row is a neighbour, so their order is exact
            for query, group in found.groupby("query_id"):
                scores = (vectors * vectors[query]).sum(axis=1)
                assert group.sort_values("rank").vec_id.tolist() == [i for i in np.argsort(-scores) if i != query]


def test_neighbours_among_vectors_of_mixed_lengths(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 128)) * np.exp(rng.normal(size=(3000, 1)))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    found = nearest.nearest(table, table.where("vec_id % 20 = 0"), bucket_rows=100, part_rows=500).toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        assert group.vec_id.is_unique and len(group) == 20
        hits += len(set(np.argsort(-scores)[:20]) & set(group.vec_id))
    assert hits >= 0.95 * 20 * 150


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 200
    pages = [(1, "http://a.example/\n1", long), (5, None, long), (3, "u", long), (4, "u", "short"), (6, "u", "short"), (7, "u", None),
             (8, "u", ""), (None, "u", long), (9, "u", "x\r\n\r\ny" * 300)]
    index = warc.write_archives(warc.mark_revisits(spark.createDataFrame(pages, "page_id long, url string, html string")), str(tmp_path))
    found = {r.page_id: r for r in warc.read_records(index, str(tmp_path), read_bytes=500).collect()}
    assert len(found) == len(pages)
    for i, _, html in pages:
        payload, r = (html or "").encode(), found[i]
        refers = 5 if html == long and i != 5 else None
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(payload), hashlib.sha1(payload).hexdigest(), refers)
        assert r.payload == (None if refers else payload) and r.record_type == ("revisit" if refers else "response")
    assert [r.page_id for r in warc.read_records(index.where("page_id = 4"), str(tmp_path)).collect()] == [4]


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, 101), (101, 100), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 61)} | {100: 100, 101: 100}


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(0, 2 ** 63, 5000).astype(np.uint64)
    assert sorted(PerfectHash(keys).numbers(keys)) == list(range(5000))


def test_pipeline_stages(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).columns == docs.columns, name
    result = corpus_pipeline.run(spark, root)
    assert "token_ids" in result.columns and result.count() > 0


def test_archives_are_read_by_many_tasks(spark, tmp_path):
    # Made-up pages, all different.
    pages = spark.createDataFrame([(i, "https://example.net", f"{i} " * 500) for i in range(200)], "page_id long, url string, html string")
    index = warc.write_archives(warc.mark_revisits(pages), str(tmp_path))
    found = warc.read_records(index, str(tmp_path), task_bytes=1000)
    assert found.count() == 200 and found.rdd.getNumPartitions() > 10
