"""Parquet tables of one data folder, read by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "study_manifest", "sumstat_lines", "dbsnp_sites", "rsid_subset", "cohort_variants",
    "cohort_samples", "genotype_packed", "ld_blocks", "chain_lines", "study_regions",
    "native_sumstats", "fitted_weights", "study_files", "plink_files",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).cohort_variants``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
