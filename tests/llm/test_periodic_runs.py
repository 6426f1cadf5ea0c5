"""Periodic runs against a search that tries every period at every word."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import pytest

from genoflux.llm.periodic_runs import find_periodic_runs, summarize_runs


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start, then period."""
    found, n = [], len(words)
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            smaller = any(s <= start and start + length <= s + m and q % p == 0 for s, m, p in found)
            if length >= max(24, 3 * q) and not smaller:
                found.append((start, length, q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(7)
    made = [None, "", " \t\n", "one", "a " * 23, "a " * 24, "a b " * 12 + "a", "x " * 3000, ("é ñ\n" * 30) + "  end"]
    for _ in range(250):
        words: list[str] = []
        for _ in range(draw.randrange(1, 6)):
            part = draw.choices("ab" if draw.random() < 0.5 else [f"w{i}" for i in range(40)], k=draw.randrange(1, 45))
            times = draw.choice((1, 1, 2, 3, 4, 7))
            words += (part * times)[:len(part) * times - draw.randrange(len(part))]
        made.append(draw.choice((" ", "\n", " \t ")).join(words))
    # A sequence without any cube, which defeats hashes that are plain polynomials.
    made.append(" ".join("ab"[bin(i).count("1") % 2] for i in range(4096)))
    made.append(" ".join(str(i % 501) for i in range(2000)) + " tail " + "p q r " * 9)
    return made


def test_runs_equal_those_of_trying_every_period(spark, texts):
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)] + [(3, "one", "again")], "doc_id long, text string, runs string")
    found = find_periodic_runs(docs.repartition(3)).collect()
    assert len(found) == len(texts) + 1
    several = 0
    for row in found:
        words = (texts[row.id] or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        runs = all_runs(words)
        several += len(runs) > 1
        assert [tuple(r) for r in row.runs] == runs, row.id
        assert row.n_words == len(words) and row.collapsed == collapsed(words, runs)
    assert several > 20


def test_summary_names_the_strongest_run(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_periodic_runs(docs)
    runs = {r.id: ([tuple(x) for x in r.runs], r.collapsed) for r in found.collect()}
    for row in summarize_runs(found).collect():
        spans, text = runs[row.id]
        best = min(spans, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(spans), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if spans else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in spans).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_run_up_to_the_last_word_of_the_table(spark):
    docs = spark.createDataFrame([(1, " ".join(str(i % 700) for i in range(700 * 5 + 3)))], "doc_id long, text string")
    assert [tuple(r) for r in find_periodic_runs(docs).first().runs] == [(0, 3503, 700)]


def test_empty_table(spark):
    assert summarize_runs(find_periodic_runs(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
