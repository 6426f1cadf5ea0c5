"""Incremental maintenance of result tables.

Weight fits arrive per (study, chromosome) over many runs. The stored weights table is
partitioned by study and chrom; a run writes only the partitions it fitted, and a stored
partition is replaced only by a newer fit, so replays and restarts are idempotent.
"""
