"""Quality rules applied as a short-circuit cascade.

Each rule rejects documents by a few measures of their text. On a sample, every rule is
timed and its rejections are counted. The cascade then runs the rules in the order of
rejections per second, and a document that a rule rejects is not measured further. The
order changes how long a run takes, never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewership.llm.batches import small_batches
from viewership.llm.words import text_column, word_chunks

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_CONTINUES = np.arange(256) & 0xC0 == 0x80  # bytes after the first of a UTF-8 character


def _byte_counts(column: pa.Array, counted: np.ndarray) -> np.ndarray:
    data, offsets = text_column(column)
    out = np.zeros(len(column), dtype=np.int64)
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        out[i] = np.count_nonzero(counted[data[a:b]])
    return out


def n_words(column: pa.Array) -> np.ndarray:
    """Words of each text."""
    return np.concatenate([np.diff(w.bounds) for _, _, w in word_chunks(column)])


def word_chars(column: pa.Array) -> np.ndarray:
    """Code points in words."""
    return _byte_counts(column, ~_SPACE & ~_CONTINUES)


def n_symbols(column: pa.Array) -> np.ndarray:
    """Characters of #*$%&|<>."""
    return _byte_counts(column, _SYMBOL)


def n_dup_lines(column: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of the text."""
    out = []
    for text in column.cast(pa.binary()):
        lines = [line for line in (text.as_py() or b"").split(b"\n") if line and not line.isspace()]
        out.append(len(lines) - len(set(lines)))
    return np.array(out, dtype=np.int64)


def n_repeat_words(column: pa.Array, window: int = 5) -> np.ndarray:
    """Words in runs of five words that are found more than once in the text."""
    out = []
    for first, last, words in word_chunks(column):
        runs, inside = words.runs(window)
        at = np.flatnonzero(inside)
        doc = np.searchsorted(words.bounds, at, side="right") - 1
        order = np.lexsort((runs[at], doc))
        doc, run = doc[order], runs[at][order]
        same = (doc[1:] == doc[:-1]) & (run[1:] == run[:-1])
        repeated = at[order][np.append(same, False) | np.append(False, same)] if len(at) else at
        edge = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        edge[repeated] += 1
        edge[repeated + window] -= 1
        covered = np.append(0, np.cumsum(np.cumsum(edge[:-1]) > 0))
        out.append(covered[words.bounds[1:]] - covered[words.bounds[:-1]])
    return np.concatenate(out)


MEASURES: dict[str, Callable[[pa.Array], np.ndarray]] = {
    "n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols,
    "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat_words}


@dataclass(frozen=True)
class Rule:
    """Rejects documents for which `rejects`, given the named measures, is true."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., np.ndarray]


RULES = (
    Rule("few words", ("n_words",), lambda words: words < 10),
    Rule("repeated passages", ("n_repeat_words", "n_words"), lambda repeated, words: 100 * repeated > 20 * words),
    Rule("symbols", ("n_symbols", "n_words"), lambda symbols, words: 10 * symbols > words),
    Rule("repeated lines", ("n_dup_lines", "n_words"), lambda lines, words: 20 * lines > words),
    Rule("word length", ("word_chars", "n_words"), lambda chars, words: (chars < 2 * words) | (chars > 15 * words)),
)


class Measured:
    """Measures of a batch of texts, each taken once and only for rows that ask for it."""

    def __init__(self, column: pa.Array):
        self.column = column
        self.values: dict[str, np.ndarray] = {}
        self.known: dict[str, np.ndarray] = {}

    def get(self, name: str, rows: np.ndarray) -> np.ndarray:
        values = self.values.setdefault(name, np.zeros(len(self.column), dtype=np.int64))
        known = self.known.setdefault(name, np.zeros(len(self.column), dtype=bool))
        new = rows[~known[rows]]
        if len(new):
            whole = len(new) == len(self.column)
            values[new] = MEASURES[name](self.column if whole else self.column.take(pa.array(new)))
            known[new] = True
        return values[rows]


def cascade_order(docs: DataFrame, rules: Sequence[Rule] = RULES, fraction: float = 0.01,
                  seed: int = 11) -> list[Rule]:
    """The rules by rejections per second, most first, as found on a random sample of
    `fraction` of the rows. Rules that reject nothing there follow, cheapest first."""
    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, cost, rejected = np.arange(len(batch)), [], []
            for rule in rules if len(batch) else ():
                texts, began = Measured(batch["text"]), time.perf_counter()
                bad = rule.rejects(*(texts.get(m, rows) for m in rule.measures))
                cost.append(time.perf_counter() - began)
                rejected.append(int(bad.sum()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(cost)), pa.int32()), pa.array(cost, pa.float64()), pa.array(rejected, pa.int64())],
                ["rule", "cost", "rejected"])

    found = (docs.select("text").sample(fraction, seed).mapInArrow(trial, "rule int, cost double, rejected long")
             .groupBy("rule").agg(F.sum("cost").alias("cost"), F.sum("rejected").alias("rejected")).collect())
    worth = {r["rule"]: (-r["rejected"] / max(r["cost"], 1e-9), r["cost"]) for r in found}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: worth.get(i, (0, 0)))]


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, measures: Sequence[str] = ()) -> DataFrame:
    """`docs` (text, any others) with `kept`, false if some rule rejects the document.

    `measures` names measures to return for every document as well; they replace
    columns of the same names. A null text is measured as an empty one.
    """
    small_batches(docs.sparkSession)
    ordered = cascade_order(docs, rules)
    docs = docs.drop("kept", *measures)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, len(b), 1000)):
            texts, left = Measured(batch[names.index("text")]), np.arange(len(batch))
            for rule in ordered:
                if len(left):
                    left = left[~rule.rejects(*(texts.get(m, left) for m in rule.measures))]
            every = np.arange(len(batch))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(texts.get(m, every)) for m in measures), pa.array(np.isin(every, left))],
                [*names, *measures, "kept"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema),
                        *(f"{m} long" for m in measures), "kept boolean"])
    return docs.mapInArrow(run, schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for each of `documents`."""
    judged = judge(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), measures=tuple(MEASURES))
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", *MEASURES, base.alias("base_failed"), (F.col("kept") & ~base).alias("kept"))
