"""Allele expressions: strand complement, order- and strand-free allele keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def complement(allele: Column) -> Column:
    """Complement base by base (A-T, C-G), not reversed; characters other than ACGT vanish."""
    return F.translate(F.regexp_replace(allele, "[^ACGT]", ""), "ACGT", "TGCA")


def allele_key(a1: Column, a2: Column) -> tuple[Column, Column]:
    """Key of an allele pair that is equal for swapped and opposite-strand spellings.

    Both alleles are upper-cased; if neither contains ``A`` both are complemented;
    the two strings are then sorted. Returns the (smaller, larger) pair of columns.
    """
    u1, u2 = F.upper(a1), F.upper(a2)
    flip = ~(u1.contains("A") | u2.contains("A"))
    k1 = F.when(flip, complement(u1)).otherwise(u1)
    k2 = F.when(flip, complement(u2)).otherwise(u2)
    return F.least(k1, k2), F.greatest(k1, k2)


def is_single_base(allele: Column) -> Column:
    """True for a one-letter nucleotide."""
    return allele.rlike("^[ACGT]$")
