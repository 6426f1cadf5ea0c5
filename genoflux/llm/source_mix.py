"""Mix sources to target weights by exact quotas of word blocks.

Every document is a row of blocks of up to ``block_words`` words. A source's target, the share
of the whole that its weight asks for, becomes a quota of blocks; a source that is asked for
more than it has is passed over again, up to ``max_repeats`` times. A splitting tree deals the
quotas to output shards: at each node a multivariate hypergeometric draw decides how many
blocks of each source go left, so every shard is a fair sample of the mix and the counts of all
shards add up to the quotas exactly. A shard then takes its run of each source's permuted
blocks, which no other shard has, and shuffles them locally.

Nodes seed their draws themselves, so every task derives the same tree and reruns agree. Only
one row per source reaches the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoflux.llm.text_arrays import map_slices, word_counts
from genoflux.operators.ordering import ordered_rank
from genoflux.session import cut_lineage

BLOCK_WORDS = 64
SHARD_BLOCKS = 1 << 16
MAX_REPEATS = 3
EXACT_DRAW = 10 ** 9


def share_targets(sizes: list[int], weights: list[float], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Words each source gives: all sizes shared by weight, none above ``max_repeats`` times its size.

    What a full source cannot take is shared again among the others by weight.
    """
    limits = np.array(sizes, float) * max_repeats
    weight, targets, full = np.array(weights, float), np.zeros(len(sizes)), np.zeros(len(sizes), bool)
    while not full.all():
        targets = np.where(full, limits, 0.0)
        targets[~full] = (sum(sizes) - targets.sum()) * weight[~full] / weight[~full].sum()
        over = ~full & (targets > limits)
        if not over.any():
            break
        full |= over
    return np.minimum(targets, limits).tolist()


def _drawn(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """A hypergeometric draw; beyond the generator's range, its normal limit within the same bounds."""
    if good + bad < EXACT_DRAW:
        return int(rng.hypergeometric(good, bad, sample))
    share, total = good / (good + bad), good + bad
    spread = (sample * share * (1 - share) * (total - sample) / (total - 1)) ** 0.5
    return int(min(max(round(rng.normal(sample * share, spread)), sample - bad, 0), good, sample))


def shard_quotas(quotas: list[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (columns) in each shard (rows), dealt down the splitting tree."""
    out = np.zeros((shards, len(quotas)), np.int64)
    nodes = [(0, shards, list(quotas))]
    while nodes:
        low, high, left = nodes.pop()
        if high - low == 1:
            out[low] = left
            continue
        middle = (low + high) // 2
        rng, total = np.random.default_rng([seed, low, high]), sum(left)
        sample, taken = total * (middle - low) // (high - low), []
        for quota in left:
            total -= quota
            taken.append(_drawn(rng, quota, total, sample))
            sample -= taken[-1]
        nodes += [(low, middle, taken), (middle, high, [a - b for a, b in zip(left, taken)])]
    return out


def document_sizes(docs: DataFrame, id_col: str, source_col: str, text_col: str) -> DataFrame:
    """(id, source, size in words); rows that agree in all three are one document."""
    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("source"), pa.array(word_counts(batch.column("text")))],
                                         ["id", "source", "size"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).alias("text"))
    return map_slices(rows, work, "id long, source string, size long").distinct()


def mix_sources(docs: DataFrame, weight: Callable[[int], float], max_repeats: int = MAX_REPEATS, seed: int = 0,
                block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The documents with their source's target, and the blocks that the mix takes of them.

    ``weight`` gives the weight of the n-th source, in code point order with null last.
    Documents: id, source, size, source_size, target. Blocks, in the order of the mix: shard,
    place, id, source, first_word, n_words. Documents without words have no blocks.
    """
    spark = docs.sparkSession
    sizes = cut_lineage(document_sizes(docs, id_col, source_col, text_col))
    n_blocks = F.ceil(F.col("size") / block_words)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.sum(n_blocks).alias("blocks")).collect()
    sources.sort(key=lambda r: (r.source is None, r.source or ""))
    targets = share_targets([r["size"] for r in sources], [weight(i) for i in range(len(sources))], max_repeats)
    blocks = [int(r.blocks) for r in sources]
    quotas = [min(round(t * n / max(r["size"], 1)), max_repeats * n) for r, t, n in zip(sources, targets, blocks)]
    table = spark.createDataFrame([(r.source, r["size"], t, i) for i, (r, t) in enumerate(zip(sources, targets))],
                                  "source string, source_size long, target double, no int")
    placed = sizes.join(table.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")

    shards = max(1, -(-sum(quotas) // shard_blocks))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Where each shard's run ends in each source's permuted blocks.
        ends = np.cumsum(shard_quotas(quotas, shards, seed), axis=0)
        for batch in batches:
            no, rank = batch.column("no").to_numpy(), batch.column("rank").to_numpy() - 1
            for time in range(max_repeats):
                at = rank + time * np.array(blocks, np.int64)[no]
                drawn = np.flatnonzero(at < np.array(quotas, np.int64)[no])
                shard = np.zeros(len(drawn), np.int64)
                for source in np.unique(no[drawn]):
                    own = no[drawn] == source
                    shard[own] = np.searchsorted(ends[:, source], at[drawn][own], side="right")
                rows = batch.take(pa.array(drawn)).select(["id", "source", "first_word", "n_words"])
                yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(np.full(len(drawn), time, np.int32)), *rows.columns],
                                                 ["shard", "time", *rows.schema.names])

    cut = placed.where("size > 0").select("id", "source", "no", "size", F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block")).select(
        "id", "source", "no", (F.col("block") * block_words).alias("first_word"),
        F.least(F.lit(block_words), F.col("size") - F.col("block") * block_words).cast("long").alias("n_words"))
    permuted = ordered_rank(cut, [F.xxhash64(F.lit(seed), "id", "first_word"), F.col("id"), F.col("first_word"), F.col("n_words")], ["no"])
    mixed = permuted.mapInArrow(deal, "shard long, time int, id long, source string, first_word long, n_words long")
    ordered = (mixed.withColumn("place", F.xxhash64(F.lit(seed + 1), "id", "first_word", "time")).repartition("shard")
               .sortWithinPartitions("shard", "place", "id", "first_word", "time"))
    return placed.drop("no"), ordered.select("shard", "place", "id", "source", "first_word", "n_words")


def taken_words(documents: DataFrame, blocks: DataFrame) -> DataFrame:
    """``documents`` with ``taken``: the words the mix takes of each, repeats counted."""
    taken = blocks.groupBy("id", "source").agg(F.sum("n_words").alias("taken")).select(
        F.col("id").alias("taken_id"), F.col("source").alias("taken_source"), "taken")
    return documents.join(taken, (F.col("id") == F.col("taken_id")) & F.col("source").eqNullSafe(F.col("taken_source")), "left").select(
        *documents.columns, F.coalesce("taken", F.lit(0)).alias("taken"))


def repeating_weight(place: int) -> float:
    """Weights 1, 2, 3 in turn."""
    return place % 3 + 1.0


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to source weights 1, 2, 3 in turn and report what the mix takes.

    Columns: doc_id, size, source_size, target (of the document's source), taken.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return taken_words(*mix_sources(docs, repeating_weight)).select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
