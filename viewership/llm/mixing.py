"""Mixing of text sources to target weights.

Each source's documents are laid end to end and cut into blocks of `block_words` words.
A source's target is filled by slots of one block each. Every slot is thrown to an
output shard at random, so a source's counts over the shards are a multinomial draw that
adds up to its target. The source's own pseudorandom permutation maps a slot to the index
of a block, afresh for each pass over the source, and slots and blocks are joined by
index. So no block is taken again before all others of its source are.

Everything is a DataFrame expression; nothing depends on the order of rows or on how
they are partitioned, so reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewership.session import checkpoint_root

BLANK = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 1024
ROUNDS = 6
SLOTS_IN_CHUNK = 10_000
MOST_PASSES = 3


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """source_key, source_size and target of each source of `sizes` (source, source_key, size).

    Sources in code-point order, null last, weigh `weights`, repeated as often as needed.
    The targets share the size of all sources. None exceeds MOST_PASSES times its
    source's size; what is above is shared among the others by weight. The window over
    all sources has one row for each.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    every = Window.partitionBy(F.lit(1))
    rising = every.orderBy(F.col("most") / F.col("weight"), "source_key").rowsBetween(Window.unboundedPreceding, -1)
    sources = (sizes.groupBy("source", "source_key").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                  (place % len(weights) + 1).cast("int")))
               .withColumn("most", (MOST_PASSES * F.col("source_size")).cast("double")))
    # In rising order of most / weight, `level` is the target per weight if all sources
    # before are at their most. The first one that fits holds for all from there on.
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(rising), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(rising), F.lit(0.0))))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    return (sources.withColumn("level", level).withColumn("level", F.max(fits).over(every))
            .select("source_key", "source_size",
                    F.least(F.col("level") * F.col("weight"), "most").alias("target")))


def place_documents(docs: DataFrame) -> DataFrame:
    """doc_id, source, row_hash, size in words, source_key, and `start`: how many words
    of its source precede the document. Running sums are taken in buckets of documents,
    so a source of any size is spread over many tasks."""
    rows = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string").alias("source"),
        F.xxhash64("doc_id", "source", "text").alias("row_hash"),
        F.when(F.col("text").isNull(), 0).otherwise(F.regexp_count("text", F.lit(WORD))).cast("long").alias("size"))
    rows = rows.withColumns({
        "source_key": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
        "bucket": F.pmod(F.xxhash64("row_hash"), F.lit(BUCKETS)).cast("int")})
    within = (Window.partitionBy("source_key", "bucket").orderBy("doc_id", "row_hash")
              .rowsBetween(Window.unboundedPreceding, -1))
    before = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0))).checkpoint()
    buckets = (rows.groupBy("source_key", "bucket").agg(F.sum("size").alias("size"))
               .select("source_key", "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset")))
    return (rows.join(buckets, ["source_key", "bucket"])
            .withColumn("start", F.col("start") + F.col("offset")).drop("bucket", "offset"))


def draw_slots(targets: DataFrame, block_words: int, shards: int, seed: int) -> DataFrame:
    """One row for each slot: source_key, slot, pass, shard, block and words taken of it.
    The last slot of a source takes only what its target still wants."""
    partitions = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    plan = (targets.where("source_size > 0").withColumns({
        "wanted": F.round("target").cast("long"),
        "full": F.floor(F.col("source_size") / block_words),
        "blocks": F.ceil(F.col("source_size") / block_words)})
        # The largest power of two that fits into the full blocks, and about its root.
        .withColumn("bits", F.floor(F.log2(F.greatest("full", F.lit(1)) + F.lit(0.5))))
        .withColumn("power", F.pow(F.lit(2), "bits").cast("long"))
        .withColumn("half", F.pow(F.lit(2), F.floor(F.col("bits") / 2) + 1).cast("long"))
        .withColumn("passes", F.floor(F.col("wanted") / F.col("source_size")))
        .withColumn("rest", F.col("wanted") - F.col("passes") * F.col("source_size"))
        .withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block_words)))
    chunks = plan.where("slots > 0").withColumn(
        "chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(SLOTS_IN_CHUNK).cast("long"))))
    slots = (chunks.repartition(partitions, "source_key", "chunk")
             .withColumn("slot", F.explode(F.sequence(
                 "chunk", F.least(F.col("chunk") + SLOTS_IN_CHUNK, "slots") - 1)))
             .withColumn("pass", F.floor(F.col("slot") / F.col("blocks")))
             .withColumn("rank", F.col("slot") % F.col("blocks")))
    slots = _permuted(slots, seed)
    length = F.least(F.lit(block_words).cast("long"), F.col("source_size") - F.col("block") * block_words)
    return slots.select(
        "source_key", "slot", "pass", F.pmod(F.xxhash64(F.lit(seed), "source_key", "slot"), F.lit(shards)).alias("shard"),
        "block", F.when(F.col("pass") < F.col("passes"), length)
        .otherwise(F.least(length, F.col("rest") - F.col("rank") * block_words)).alias("words"))


def _permuted(slots: DataFrame, seed: int) -> DataFrame:
    """Adds `block`, a permutation of `rank` over the full blocks of each source and pass.
    A block that is not full keeps the last rank.

    Each round scrambles the numbers below the largest power of two that fits, and then
    turns the whole range by a pseudorandom step. Both are one to one.
    """
    one = F.lit(1).cast("long")
    turns = F.array(*(F.abs(F.xxhash64(F.lit(seed), F.lit(i), "source_key", "pass") % (1 << 40)) for i in range(ROUNDS)))

    def one_round(block: Column, turn: Column) -> Column:
        scrambled = (block.bitwiseXOR(F.floor(block / F.col("half"))) * (turn % (1 << 21) * 2 + 1)) % F.col("power")
        return (F.when(block < F.col("power"), scrambled).otherwise(block) + turn) % F.col("full")

    return slots.withColumn("block", F.when(
        F.col("rank") < F.col("full"), F.aggregate(turns, F.col("rank") * one, one_round)).otherwise(F.col("rank")))


def taken_pieces(placed: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    """The words of documents that slots take: source_key, start (of the document), pass,
    shard, first word and number of words."""
    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = (placed.where("size > 0").select("source_key", "start", "size", F.explode(
        F.sequence(F.floor(F.col("start") / block_words), last)).alias("block"))
        .withColumn("from", F.greatest(F.col("start"), F.col("block") * block_words)))
    until = F.least(F.col("start") + F.col("size"), F.col("block") * block_words + F.col("words"))
    # There is a slot for every block_words words, so slots are shuffled, never broadcast.
    return (pieces.hint("merge").join(slots, ["source_key", "block"])
            .withColumn("n", until - F.col("from")).where("n > 0")
            .select("source_key", "start", "pass", "shard", (F.col("from") - F.col("start")).alias("first"), "n"))


def mix_sizes(docs: DataFrame, block_words: int = 1024, shards: int = 256, seed: int = 17) -> DataFrame:
    """How much of each row of `docs` (doc_id, text, source) the mix takes: doc_id, size,
    source_size, target of its source, and taken, all in words. Repeats count, and no
    document is taken more than MOST_PASSES times. Null and empty texts have no words."""
    checkpoint_root(docs.sparkSession)
    placed = place_documents(docs).checkpoint()
    targets = source_targets(placed).checkpoint()
    taken = (taken_pieces(placed, draw_slots(targets, block_words, shards, seed), block_words)
             .groupBy("source_key", "start").agg(F.sum("n").alias("taken")))
    found = F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long")
    return (placed.join(taken, ["source_key", "start"], "left").join(targets, "source_key")
            .select("doc_id", "size", "source_size", "target", found.alias("taken")))


def mix_texts(docs: DataFrame, block_words: int = 1024, shards: int = 256, seed: int = 17) -> DataFrame:
    """The mix itself, in the columns of `docs` (doc_id, text, source, any others) and the
    output shard. A document has one row for each pass and shard that takes some of it,
    with the words taken and the white space before each; a text taken whole is as it
    was. Of rows equal in doc_id, text and source, one gives the other columns."""
    checkpoint_root(docs.sparkSession)
    placed = place_documents(docs).checkpoint()
    slots = draw_slots(source_targets(placed).checkpoint(), block_words, shards, seed)
    spans = (taken_pieces(placed, slots, block_words).groupBy("source_key", "start", "pass", "shard")
             .agg(F.array_sort(F.collect_list(F.struct("first", "n"))).alias("spans"), F.sum("n").alias("taken"))
             .join(placed.select("source_key", "start", "size", "row_hash").where("size > 0"), ["source_key", "start"])
             .select("row_hash", "spans", F.col("shard").alias("output_shard"), (F.col("taken") == F.col("size")).alias("whole")))
    row_hash = F.xxhash64(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
    rows = docs.select(row_hash.alias("row_hash"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    text = F.when(F.col("whole"), F.col("doc.text")).otherwise(_cut(F.col("doc.text"), F.col("spans")))
    return (rows.dropDuplicates(["row_hash"]).join(spans, "row_hash")
            .select(*((text if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns if c != "output_shard"),
                    "output_shard"))


def _cut(text: Column, spans: Column) -> Column:
    words = F.regexp_extract_all(text, F.lit(f"{BLANK}*{WORD}"), F.lit(0))
    return F.array_join(F.transform(spans, lambda s: F.array_join(
        F.slice(words, (s["first"] + 1).cast("int"), s["n"].cast("int")), "")), "")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of each of `documents` a mix of their sources takes."""
    return mix_sizes(spark.read.parquet(f"{root}/documents.parquet"))
