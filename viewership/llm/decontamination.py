"""Passages of benchmarks that stand in documents.

Every run of `window` words of an item is a window; a shorter item is one window. Documents
that hold a window's words in a row are found by a prefix-filtered join:

1. Windows and documents are cut into shingles of `shingle` words. Shingles of documents
   that no window has are dropped at once.
2. A window's shingles are ordered by rarity. As a document must hold all of them, only
   those with the rarest one, the window's necessary prefix, are candidates.
3. The window must fit into the document at the place that the prefix gives it.
4. What is left is verified: all of the window's shingles must stand at their places.

Everything is a DataFrame expression. Arrays are exploded with the `outer` functions, as the
others add a filter that would compute the words anew for each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewership.session import checkpoint_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SENT_ROWS = 1_000_000  # shingles of benchmarks up to this number are sent to every worker


def words_of(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, with A-Z read as a-z."""
    # Lower case of pure ASCII is the same, and much faster.
    plain = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.regexp_extract_all(F.coalesce(plain, F.lit("")), F.lit(WORD), F.lit(0))


def _runs(words: Column, length: int) -> Column:
    """All runs of `length` words, each joined by blanks."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (length - 1), F.lit(0)))
    return F.transform(starts, lambda word, i: F.concat_ws(" ", word, *(F.get(words, i + k) for k in range(1, length))))


def _sent(small: DataFrame) -> DataFrame:
    """The join side, sent to every worker if it has few enough rows."""
    return F.broadcast(small) if small.count() <= SENT_ROWS else small


def item_windows(items: DataFrame, window: int = 10) -> tuple[DataFrame, DataFrame]:
    """The distinct windows of `items` (item_id, text) as window, n_words and words, and
    which item holds which (window, item_id)."""
    words = items.select(F.col("item_id").cast("string"), words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    held = words.select("item_id", F.explode_outer(F.when(F.size("words") < window, F.array(F.array_join("words", " ")))
                                             .otherwise(_runs(F.col("words"), window))).alias("text")).distinct().checkpoint()
    windows = (held.select("text").distinct().withColumn("window", F.monotonically_increasing_id())
               .withColumn("words", F.split("text", " ")).withColumn("n_words", F.size("words")).checkpoint())
    return windows.select("window", "n_words", "words"), held.join(windows, "text").select("window", "item_id")


def occurrences(docs: DataFrame, windows: DataFrame, shingle: int = 5) -> DataFrame:
    """Where `windows` stand in `docs` (doc_id, text): doc_id, text_hash, window, start (from 0)
    and n_words of the window."""
    lengths = [r[0] for r in windows.select(F.least("n_words", F.lit(shingle))).distinct().collect()]  # at most `shingle` numbers
    if not lengths:
        return windows.sparkSession.createDataFrame([], "doc_id long, text_hash long, window long, start int, n_words int")
    own = None
    for n in lengths:
        some = windows.where(F.least("n_words", F.lit(shingle)) == n).select(
            "window", "n_words", F.posexplode_outer(_runs(F.col("words"), n)).alias("offset", "text"))
        own = some if own is None else own.unionByName(some)
    own = own.checkpoint()
    names = own.select("text").distinct().withColumn("shingle", F.monotonically_increasing_id()).checkpoint()

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    runs = texts.select("doc_id", "text_hash", F.size("words").alias("doc_words"),
                        F.array(*(_runs(F.col("words"), n) for n in lengths)).alias("runs"))
    if len(lengths) > 1:
        runs = runs.select("doc_id", "text_hash", "doc_words", F.explode_outer("runs").alias("runs"))
    else:
        runs = runs.withColumn("runs", F.col("runs")[0])
    found = (runs.select("doc_id", "text_hash", "doc_words", F.posexplode_outer("runs").alias("place", "text"))
             .join(_sent(names), "text").drop("text").distinct().checkpoint())

    own = own.join(names, "text").drop("text")
    rarity = found.groupBy("shingle").agg(F.count("*").alias("n"))
    # A window with a shingle that no document has can't occur.
    prefix = (own.join(rarity, "shingle", "left").groupBy("window", "n_words")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")).alias("rarest"), F.count("*").alias("shingles"))
              .where("rarest.n > 0").select("window", "n_words", "shingles", "rarest.offset", "rarest.shingle").checkpoint())
    start = F.col("place") - F.col("offset")
    candidates = (found.join(_sent(prefix), "shingle").withColumn("start", start)
                  .where((F.col("start") >= 0) & (F.col("start") + F.col("n_words") <= F.col("doc_words")))
                  .select("doc_id", "text_hash", "window", "n_words", "shingles", "start"))
    wanted = candidates.join(_sent(own.select("window", "offset", "shingle")), "window").withColumn("place", F.col("start") + F.col("offset"))
    there = found.select(F.col("doc_id").alias("other_id"), "text_hash", "place", "shingle")
    held = wanted.join(there, (wanted["text_hash"] == there["text_hash"]) & wanted["doc_id"].eqNullSafe(there["other_id"])
                       & (wanted["place"] == there["place"]) & (wanted["shingle"] == there["shingle"]), "left_semi")
    return (held.groupBy("doc_id", "text_hash", "window", "start", "n_words", "shingles").agg(F.count("*").alias("n"))
            .where("n = shingles").select("doc_id", "text_hash", "window", "start", "n_words"))


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 5) -> DataFrame:
    """What each row of `docs` (doc_id, text) holds of the benchmark `items` (item_id, text):
    doc_id, n_words, n_hit (words inside any window), n_items and items, the ids of items with
    windows found, sorted as strings.

    Null and empty texts have no words and no windows. Items without an id mark words, but
    aren't listed. Rows of `docs` that are equal get equal results; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    windows, held = item_windows(items, window)
    hits = occurrences(docs, windows, shingle).checkpoint()
    doc = ["doc_id", "text_hash"]
    # Words that spans add to those before them, in the order of their starts.
    earlier = Window.partitionBy(*doc).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = (hits.select(*doc, "start", (F.col("start") + F.col("n_words")).alias("end")).distinct()
             .withColumn("reached", F.coalesce(F.max("end").over(earlier), F.lit(0)))
             .groupBy(*doc).agg(F.sum(F.greatest(F.col("end") - F.greatest("start", "reached"), F.lit(0))).alias("n_hit")))
    found = (hits.select(*doc, "window").distinct().join(_sent(held), "window").groupBy(*doc)
             .agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    marks = spans.join(found.withColumnRenamed("doc_id", "same_id"),
                       (spans["text_hash"] == found["text_hash"]) & spans["doc_id"].eqNullSafe(F.col("same_id")), "left").select(
        spans["doc_id"].alias("marked_id"), spans["text_hash"].alias("marked_hash"), "n_hit", "items")
    counted = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                          F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("n_words"))
    items_of = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(marks, (F.col("text_hash") == F.col("marked_hash")) & F.col("doc_id").eqNullSafe(F.col("marked_id")), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items_of).cast("long").alias("n_items"), items_of.alias("items"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of the `benchmark` items stands in each of `documents`."""
    found = contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
