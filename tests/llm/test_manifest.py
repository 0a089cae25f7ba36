"""The Merkle manifest against trees built level by level in plain Python."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewership.llm import manifest


def join(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_root(level):
    while len(level) > 1:
        level = [join(*level[i:i + 8]) for i in range(0, len(level), 8)]
    return level[0]


@pytest.mark.parametrize("levels", [1, 2, 3, 4, 5])
def test_addresses_are_one_to_one_and_keep_subtrees_together(levels):
    at = [manifest.address(levels, d, np.arange(8 ** d)) for d in range(levels)]
    assert sorted(np.concatenate(at).tolist()) == list(range(manifest.tree_size(levels)))
    lower = levels - levels // 2
    if levels > 1:  # the first subtree below the cut is one unbroken range behind the upper part
        first = np.concatenate([at[levels // 2 + d][:8 ** d] for d in range(lower)])
        size = manifest.tree_size(levels // 2)
        assert sorted(first.tolist()) == list(range(size, size + manifest.tree_size(lower)))


def test_proofs_lead_to_the_root_only_from_unaltered_rows(spark):
    sizes = {"b": 4100, "a": 9, None: 1, "": 8, "é": 2}
    rows = [(lang, i, f"t{i}") for lang, n in sizes.items() for i in range(n)]
    rows += [("a", None, "no id"), ("a", 4, "t4"), ("a", 5, None)]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "lang string, id long, text string, root string")
    hashed = docs.withColumn("leaf", manifest.row_hash(F.col("id"), F.col("text")))
    proved = manifest.proved_rows(hashed, "lang", ["id"], "leaf")
    found = proved.select("lang", "id", "text", "leaf", "subroot", "root", manifest.fold(F.col("leaf"), F.col("steps")).alias("folded"),
                          manifest.fold(F.lit("0" * 64), F.col("steps")).alias("wrong")).collect()

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {}
    for lang, i, text in rows:
        leaves.setdefault(lang, []).append((i is not None, i or 0, join(field(i), field(text))))
    subroots = {lang: tree_root([leaf for *_, leaf in sorted(own)]) for lang, own in leaves.items()}
    root = tree_root([subroots[lang] for lang in sorted(subroots, key=lambda x: (x is not None, (x or "").encode()))])
    assert len(found) == len(rows)
    assert {(r.lang, r.subroot) for r in found} == set(subroots.items())
    assert {r.root for r in found} == {r.folded for r in found} == {root}
    assert all(r.wrong != root for r in found)


def test_a_lone_row_is_its_own_root(spark):
    one = spark.createDataFrame([("x", 1, "leaf")], "lang string, id long, leaf string")
    row = manifest.proved_rows(one.withColumn("leaf", F.sha2("leaf", 256)), "lang", ["id"], "leaf").first()
    assert row.root == row.subroot == row.leaf and row.steps == []


def test_no_rows(spark):
    assert manifest.proved_rows(spark.createDataFrame([], "lang string, id long, leaf string"), "lang", ["id"], "leaf").count() == 0
