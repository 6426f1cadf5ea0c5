"""Weight fits arriving as files, folded into the weights table with Structured Streaming.

Fit jobs drop their results (weight rows with ``fitted_at``) as Parquet files into a
landing folder. A stream over that folder hands each micro-batch to ``weight_store.upsert``,
which replaces a stored (study, chrom) partition only with a newer fit. The stream's
checkpoint records which files were processed, so a restarted or replayed stream neither
skips nor double-applies a batch, and the upsert itself is idempotent, so arrival order
does not matter.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from genoflux.session import output_dir, shared_checkpoint_dir
from genoflux.streaming import weight_store

FIT_FILE_SCHEMA = ("study string, chrom string, snp string, pos bigint, a1 string, a2 string, "
                   "weight double, fitted_at timestamp")


def fold_landed_fits(spark: SparkSession, landing_dir: str, table: str,
                     checkpoint: str | None = None, once: bool = True) -> DataFrame:
    """Upsert every not yet processed fit file of ``landing_dir`` into ``table``.

    With ``once`` the stream processes what has landed and stops (``availableNow``);
    otherwise it keeps running and the started query is left to the caller through the
    session's stream manager. Returns the weights table as stored.
    """
    root = shared_checkpoint_dir(spark) or output_dir(spark)
    # The default checkpoint is derived from the table path, so a restart finds it again.
    digest = hashlib.sha1(table.encode()).hexdigest()[:16]
    location = checkpoint or f"{root.rstrip('/')}/genoflux-streams/weights-{digest}"
    fits = spark.readStream.schema(FIT_FILE_SCHEMA).parquet(landing_dir)
    writer = (fits.writeStream.foreachBatch(lambda batch, _: weight_store.upsert(batch, table))
              .option("checkpointLocation", location))
    if once:
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        writer.start()
    return weight_store.read(spark, table)
