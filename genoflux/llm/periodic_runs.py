"""Runs in texts: stretches of words that repeat themselves with a fixed period.

The words of a text are taken as they would be appended one after the other. Each completed block
of a power-of-two length gets a catcher, which waits for the block's words to come again within
twice the block's length. When they do, comparing backwards and forwards from both places tells
how far the repetition reaches. Squares (two equal stretches side by side) that overlap with the
same period merge into one run. A block waits only for periods from its own length up to twice
that, and the smallest blocks also for shorter ones, so every period has one level of blocks and
a new word meets one block per level. All catchers of a level advance in one array comparison
over a slice of texts.

Every run of at least 24 words and three periods holds a whole block followed by its repetition,
so none is missed; words are compared themselves before a run is reported, so none is invented.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoflux.llm.text_arrays import binary_array, map_slices, mix64, text_bytes, word_spans

MIN_WORDS = 24
MIN_PERIODS = 3
SMALLEST_BLOCK = 8  # the largest power of two that fits three times into the shortest run


def _stretch(words: np.ndarray, block: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``block`` in which words ``period`` apart are equal."""
    end, step, last = block, 64, len(words) - period
    while end < last:
        high = min(end + step, last)
        differ = np.flatnonzero(words[end:high] != words[end + period:high + period])
        if len(differ):
            end += int(differ[0])
            break
        end, step = high, 2 * step
    start, step = block, 64
    while start:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + period:start + period])
        if len(differ):
            start = low + int(differ[-1]) + 1
            break
        start, step = low, 2 * step
    return start, end + period


class _Runs:
    """Runs found so far, with the question whether a stretch lies inside one."""

    def __init__(self):
        self.found: list[tuple[int, int, int]] = []
        self._index()

    def _index(self) -> None:
        runs = np.array(sorted(self.found), np.int64).reshape(-1, 3)
        self.starts, self.reach = runs[:, 0], np.maximum.accumulate(runs[:, 1])

    def add(self, new: list[tuple[int, int, int]]) -> None:
        if new:
            self.found += new
            self._index()

    def cover(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if not self.found:
            return np.zeros(len(starts), bool)
        before = np.searchsorted(self.starts, starts, side="right") - 1
        return (before >= 0) & (self.reach[before] >= ends)


def _new_runs(words: np.ndarray, blocks: np.ndarray, periods: np.ndarray, size: int, runs: _Runs) -> list[tuple[int, int, int]]:
    """Runs around blocks of ``size`` words that come again a period later.

    A repetition inside a run with a period of at most ``size`` only repeats that run's period.
    """
    fresh = ~runs.cover(blocks, blocks + periods + size)
    keys = np.sort(periods[fresh] * len(words) + blocks[fresh])
    new, at = [], 0
    while at < len(keys):
        period, block = divmod(int(keys[at]), len(words))
        start, end = _stretch(words, block, period)
        if end - start >= max(MIN_WORDS, MIN_PERIODS * period):
            new.append((start, end, period))
        # All blocks up to there belong to the same stretch.
        at = max(at + 1, int(np.searchsorted(keys, period * len(words) + end - period - size, side="right")))
    return new


def runs_of_words(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs in a sequence of word codes, as rows (start, end, period) by start, then period.

    Texts follow each other with a code of its own after each, so no run crosses them;
    ``longest`` is the number of words in the longest one.
    """
    top = SMALLEST_BLOCK
    while 2 * top * MIN_PERIODS <= longest:
        top *= 2
    # Codes that occur nowhere else fill the last block and end every comparison.
    padding = -(len(words) % -top) + top
    words = np.concatenate((words, np.arange(-padding, 0) + min(0, int(words.min(initial=0)))))
    hashes, size, runs = mix64(words.astype(np.uint64)), 1, _Runs()
    while size <= top and longest >= MIN_WORDS:
        if size >= SMALLEST_BLOCK:
            level = hashes[:len(hashes) // size * size].reshape(-1, size)
            row, column = np.nonzero(level[1:] == level[:-1, :1])
            blocks, periods = row * size, column + size
            if size == SMALLEST_BLOCK:
                row, column = np.nonzero(level[:, 1:] == level[:, :1])
                blocks, periods = np.concatenate((row * size, blocks)), np.concatenate((column + 1, periods))
                for period in range(1, 2 * size):
                    here = periods == period
                    runs.add(_new_runs(words, blocks[here], periods[here], size, runs))
            else:
                runs.add(_new_runs(words, blocks, periods, size, runs))
        joined = hashes[:-size] * np.uint64(0x9E3779B97F4A7C15) + hashes[size:]
        hashes, size = (joined ^ (joined >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9), 2 * size
    found = np.array(runs.found, np.int64).reshape(-1, 3)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _find(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    data, offsets = text_bytes(batch.column("text"))
    starts, ends, rows = word_spans(data, offsets)
    counts = np.bincount(rows, minlength=batch.num_rows)
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    lengths = ends - starts
    codes = binary_array(data[solid], np.concatenate(([0], np.cumsum(lengths)))).dictionary_encode().indices.to_numpy()
    # One place more for each text: a code of its own ends it.
    firsts = np.cumsum(counts) - counts + np.arange(batch.num_rows)
    words = -1 - np.arange(len(codes) + batch.num_rows, dtype=np.int64)
    words[np.arange(len(codes)) + rows] = codes
    runs = runs_of_words(words, int(counts.max(initial=0)))
    run_rows = np.searchsorted(firsts, runs[:, 0], side="right") - 1

    # Keep the first period of each run, drop the rest of it.
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = (np.cumsum(change)[:-1] == 0)[np.arange(len(codes)) + rows]
    stay = solid
    stay[solid] = np.repeat(kept, lengths)
    # A kept word is followed by one space if another kept word of its text comes later.
    follows = np.flatnonzero(kept)
    follows = follows[:-1][rows[follows[:-1]] == rows[follows[1:]]]
    data = data.copy()
    data[ends[follows]] = 32
    stay[ends[follows]] = True
    sizes = np.concatenate(([0], np.cumsum(stay)))[offsets]
    spans = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - firsts[run_rows]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], ["start", "length", "period"])
    places = np.concatenate(([0], np.cumsum(np.bincount(run_rows, minlength=batch.num_rows)))).astype(np.int32)
    yield pa.RecordBatch.from_arrays(
        [batch.column("id"), pa.array(counts.astype(np.int64)), pa.ListArray.from_arrays(pa.array(places), spans),
         binary_array(data[stay], sizes).cast(pa.binary()).cast(pa.string())], ["id", "n_words", "runs", "collapsed"])


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of each text, and the text with every run cut to its first period.

    Columns: id, n_words, runs (array of start, length and period in words, by start, then
    period) and collapsed (the words that stay, joined by one space). A run is a stretch of at
    least 24 words and three of its smallest periods that can't be extended. Null, empty and
    blank texts have no words, no runs and an empty text. Rows are handled one by one, so
    repeated ids stay. Memory grows with the longest text, not with the table.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_slices(rows, _find, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, "
                                   "runs array<struct<start:long,length:long,period:long>>, collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """Per text the number of runs, its strongest one and digests of all runs and of what stays.

    The strongest run repeats most often (length over period, compared exactly; ties: the first,
    then the shorter period). Columns: id, n_runs, start, length, period, exponent_milli,
    runs_sha256 (lines of start, length and period), collapsed_sha256.
    """
    best = F.expr("""aggregate(runs, cast(null as struct<start:bigint,length:bigint,period:bigint>), (best, run) ->
        if(best is null or run.length * best.period > best.length * run.period, run, best))""")
    lines = F.concat_ws("", F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))))
    return found.withColumn("best", best).select(
        "id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
