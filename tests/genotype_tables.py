"""Small genotype tables built by tests, packed the way the cohort stores them."""

from __future__ import annotations

import numpy as np

# a1 copies (0, 1, 2) to code; -1 (missing call) is code 1.
COPIES_TO_CODE = {2: 0, 1: 2, 0: 3, -1: 1}


def pack(a1_copies: np.ndarray) -> list[tuple[int, bytes]]:
    """Pack one variant's a1 copies (-1 = missing) into (sample_block, codes) rows."""
    rows = []
    for block, start in enumerate(range(0, len(a1_copies), 1024)):
        chunk = a1_copies[start:start + 1024]
        codes = bytearray((len(chunk) + 3) // 4)
        for i, c in enumerate(chunk):
            codes[i // 4] |= COPIES_TO_CODE[int(c)] << (2 * (i % 4))
        rows.append((block, bytes(codes)))
    return rows


def genotype_frame(spark, a1_copies_by_variant: dict[str, np.ndarray]):
    rows = [(v, b, c) for v, g in a1_copies_by_variant.items() for b, c in pack(np.asarray(g))]
    return spark.createDataFrame(rows, "variant_id string, sample_block int, codes binary")


def samples_frame(spark, n: int):
    return spark.createDataFrame([(f"S{i:05d}", f"F{i}", 1, i) for i in range(n)],
                                 "sample_id string, family_id string, sex int, sample_index bigint")
