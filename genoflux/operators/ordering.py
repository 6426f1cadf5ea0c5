"""Dense 1-based ranks in a total order without funnelling rows through one task.

``row_number()`` over a window without a partition (or partitioned by a key that may hold a
third of the rows) sends every row of that partition to a single task. Instead the rows are
range-partitioned on the full sort key, which splits even one huge group across many
tasks; each task numbers its rows locally and a small table of per-task counts turns the
local numbers into global ranks. The partitioned rows are stored once (a checkpoint) so the
counts and the numbered rows come from the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from genoflux.functions.genomic import natural_order
from genoflux.session import cut_lineage


def ordered_rank(df: DataFrame, order: Sequence[Column], group_cols: Sequence[str] = (),
                 name: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based place of each row in ``order``, restarting per ``group_cols``.

    ``order`` must make the order total (add a unique tie-breaker), so ranks are stable.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc() for g in group_cols] + list(order)
    # Range bounds come from sampling, and Spark seeds that sample per evaluation, so the
    # partitioned rows are stored once and both the counts and the rows read that copy.
    ranged = cut_lineage(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                         .withColumn("_pid", F.spark_partition_id())
                         .withColumn("_mid", F.monotonically_increasing_id()))
    # Ids are consecutive inside a task, so the first id of each (task, group) and the
    # group's row counts in earlier tasks place every row. The table has at most
    # tasks x groups rows, and groups are study-sized keys, so it is broadcast.
    spans = ranged.groupBy("_pid", *group_cols).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("_pid", *[F.col(g).alias(f"_g_{g}") for g in group_cols], "_first",
                         F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    cond = ranged["_pid"] == spans["_pid"]
    for g in group_cols:
        cond = cond & ranged[g].eqNullSafe(spans[f"_g_{g}"])
    joined = ranged.join(spans, cond)
    rank = spans["_offset"] + ranged["_mid"] - spans["_first"] + 1
    return joined.select(*[ranged[c] for c in df.columns], rank.alias(name))


def sort_genomic(panel: DataFrame) -> DataFrame:
    """Rank variants in natural genomic order: numeric chromosomes by value, then other
    chromosomes by text, then position, ties by variant_id.

    Columns: variant_id, chrom, pos, rank.
    """
    base = panel.select("variant_id", "chrom", "pos")
    ranked = ordered_rank(base, natural_order(F.col("chrom"), F.col("pos"), F.col("variant_id")))
    return ranked.select("variant_id", "chrom", "pos", "rank")
