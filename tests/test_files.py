"""File readers checked by round trips through files written from made-up rows."""

from __future__ import annotations

import gzip
import os

import numpy as np
import pytest
from genotype_tables import pack


def write(path, text, gz=False):
    opener = gzip.open if gz else open
    with opener(path, "wt") as f:
        f.write(text)


def test_harmonized_files(spark, sf001, out_dir):
    from genoflux.plans.sumstats import write_harmonized
    report = write_harmonized(spark, sf001, out_dir + "/h").collect()
    studies = {r.study for r in report}
    folders = {d.split("=", 1)[1] for d in os.listdir(out_dir + "/h/harmonized") if d.startswith("study=")}
    assert folders <= studies and folders
    some = next(iter(folders))
    files_ = [f for f in os.listdir(f"{out_dir}/h/harmonized/study={some}") if f.endswith(".csv.gz")]
    with gzip.open(f"{out_dir}/h/harmonized/study={some}/{files_[0]}", "rt") as f:
        assert f.readline().rstrip("\n").split("\t") == ["CHR", "SNP", "A1", "A2", "BP", "BETA", "P"]
    kept = {r.study: r.kept_rows for r in report}
    rows = sum(1 for _ in gzip.open(f"{out_dir}/h/harmonized/study={some}/{files_[0]}", "rt")) - 1
    assert rows == kept[some]
