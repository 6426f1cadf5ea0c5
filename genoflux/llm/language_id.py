"""Language identification of texts that may switch language, by a conditional random field.

Every word has one label, a language. Its score for each language sums learned weights of the
word itself (a lexicon), its prefixes and suffixes, and its byte trigrams; learned transitions
score each pair of neighbouring labels. Forward-backward gives each word's probability of each
language within its chain: a line, or ``CHAIN_WORDS`` words of a longer one. A text's language
is the one with the largest share of its words.

The model is fitted on the caller's machine from at most ``docs_per_language`` labelled texts
of each language, chosen by a hash of their ids; prediction runs in the tasks over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from genoflux.llm.text_arrays import binary_array, byte_codes, map_slices, span_hashes, text_bytes, word_spans

DOCS_PER_LANGUAGE = 100
FEATURE_SLOTS = 1 << 18
AFFIX_BYTES = 4
CHAIN_WORDS = 200
ROUNDS = 25
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Weights per feature slot and language, and log-scores of label pairs."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


@dataclass
class Words:
    """The words of a batch: their row, chain bounds, and the features of each distinct word."""

    rows: np.ndarray
    bounds: np.ndarray
    codes: np.ndarray
    features: np.ndarray
    feature_starts: np.ndarray


def read_words(column: pa.Array) -> Words:
    """Words between white space, lower-cased and without punctuation around them."""
    data, offsets = text_bytes(column)
    starts, ends, rows = word_spans(data, offsets)
    if not len(starts):
        return Words(rows, np.zeros(1, np.int64), rows, np.zeros(0, np.int64), np.zeros(0, np.int64))
    # Each tile runs to the next word; the white space at its end goes before equal words meet.
    tiles = binary_array(data, np.append(starts, len(data))).cast(pa.large_string())
    coded = pc.dictionary_encode(pc.ascii_rtrim_whitespace(tiles))
    distinct = pc.utf8_trim(pc.utf8_lower(coded.dictionary), ".,;:!?\"'()[]|-_*#<>/&%$@=+0123456789")
    lines = np.searchsorted(np.flatnonzero(data == 10), starts)
    fresh = np.append(True, (np.diff(lines) > 0) | (np.diff(rows) > 0))
    first = np.flatnonzero(fresh)
    place = np.arange(len(starts)) - np.repeat(first, np.diff(np.append(first, len(starts))))
    features, feature_starts = word_features(distinct)
    return Words(rows, np.append(np.flatnonzero(place % CHAIN_WORDS == 0), len(starts)), coded.indices.to_numpy(), features, feature_starts)


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of each word, one after the other, and where each word's begin.

    A word always has its lexicon feature and as many prefixes and suffixes as it has bytes.
    """
    data, offsets = text_bytes(words)
    start, end = offsets[:-1], offsets[1:]
    owner, kinds, spans = [np.arange(len(words))], [np.zeros(len(words), np.uint64)], [(start, end)]
    for size in range(1, AFFIX_BYTES + 1):
        long = np.flatnonzero(end - start >= size)
        owner += [long, long]
        kinds += [np.full(len(long), 1, np.uint64), np.full(len(long), 2, np.uint64)]
        spans += [(start[long], start[long] + size), (end[long] - size, end[long])]
    place = np.searchsorted(offsets, np.arange(len(data)), side="right") - 1
    inner = np.flatnonzero(np.arange(len(data)) + 3 <= end[place]) if len(data) else np.zeros(0, np.int64)
    owner.append(place[inner] if len(data) else inner)
    kinds.append(np.full(len(inner), 3, np.uint64))
    spans.append((inner, inner + 3))
    owners = np.concatenate(owner)
    hashes = span_hashes(data, np.concatenate([s for s, _ in spans]), np.concatenate([e for _, e in spans]), byte_codes()) if len(data) else np.zeros(len(owners), np.uint64)
    slots = ((hashes + np.concatenate(kinds) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20)) % np.uint64(FEATURE_SLOTS)
    order = np.argsort(owners, kind="stable")
    return slots[order].astype(np.int64), np.searchsorted(owners[order], np.arange(len(words)))


def forward_backward(scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's label probabilities, and the expected number of each pair of neighbours.

    All chains advance together, longest first, so a step handles one word of each.
    """
    local = np.exp(scores - scores.max(axis=1, keepdims=True)) if len(scores) else scores
    step = np.exp(transitions - transitions.max())
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    heads, lengths = bounds[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    running = np.searchsorted(-lengths, -np.arange(longest), side="left")
    ahead, behind = np.empty_like(local), np.ones_like(local)
    for t in range(longest):
        at = heads[:running[t]] + t
        now = local[at] if t == 0 else (ahead[at - 1] @ step) * local[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    pairs = np.zeros_like(step)
    for t in range(longest - 1, 0, -1):
        at = heads[:running[t]] + t
        right = local[at] * behind[at]
        back = right @ step.T
        pairs += step * (ahead[at - 1].T @ (right / (ahead[at - 1] * back).sum(axis=1, keepdims=True)))
        behind[at - 1] = back / back.sum(axis=1, keepdims=True)
    found = ahead * behind
    return found / found.sum(axis=1, keepdims=True), pairs


def _scores(words: Words, weights: np.ndarray) -> np.ndarray:
    if not len(words.codes):
        return np.zeros((0, weights.shape[1]))
    return np.add.reduceat(weights[words.features], words.feature_starts, axis=0)[words.codes]


def fit_language_model(rows: list[tuple[str, str]], rounds: int = ROUNDS, seed: int = 0) -> LanguageModel:
    """Fit weights and transitions to (text, language) rows by gradient ascent.

    Lines of all languages are shuffled and joined by threes, so that the chains switch
    language and the transitions are learned from them.
    """
    languages = sorted({language for _, language in rows})
    number = {language: i for i, language in enumerate(languages)}
    lines = [(line, number[language]) for text, language in rows for line in (text or "").split("\n") if line.split()]
    order = np.random.default_rng(seed).permutation(len(lines))
    # Carriage returns part the lines here, as a line end would end the chain.
    joined = ["\r".join(lines[i][0] for i in order[k:k + 3]) for k in range(0, len(order), 3)]
    words = read_words(pa.array(joined, pa.string()))
    counts = [len(lines[i][0].encode().split()) for i in order]
    labels = np.repeat([lines[i][1] for i in order], counts).astype(np.int64)
    n = len(languages)
    truth = np.eye(n)[labels]
    inside = np.ones(len(labels), bool)
    inside[words.bounds[:-1]] = False
    after = np.flatnonzero(inside)
    seen = np.bincount(labels[after - 1] * n + labels[after], minlength=n * n).reshape(n, n)
    weights, transitions = np.zeros((FEATURE_SLOTS, n)), np.zeros((n, n))
    squares, pair_squares = np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)
    sizes = np.diff(np.append(words.feature_starts, len(words.features)))
    for _ in range(rounds if len(labels) else 0):
        found, pairs = forward_backward(_scores(words, weights), transitions, words.bounds)
        error = np.stack([np.bincount(words.codes, (truth - found)[:, i], len(sizes)) for i in range(n)], axis=1)
        slope = np.stack([np.bincount(words.features, np.repeat(error[:, i], sizes), FEATURE_SLOTS) for i in range(n)], axis=1)
        squares += slope ** 2
        weights += 0.2 * slope / np.sqrt(squares)
        pair_squares += (seen - pairs) ** 2
        transitions += 0.2 * (seen - pairs) / np.sqrt(pair_squares)
    return LanguageModel(languages, weights.astype(np.float32), transitions)


def training_rows(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> list[tuple[str, str]]:
    """At most ``docs_per_language`` rows (text, lang) of each language, by a hash of ``id``."""
    chosen = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    rows = labelled.where("lang is not null and text is not null").withColumn("_place", F.row_number().over(chosen))
    return sorted((r.text, r.lang) for r in rows.where(F.col("_place") <= docs_per_language).select("text", "lang").collect())


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of the text's words in that language.

    A null text or one without a letter is ``und`` with score 0, as is every text if the model
    knows no language. Older columns of these names are replaced.
    """
    kept = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score")]
    schema = docs.select(*[F.col(f"`{f.name}`") for f in kept]).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        column = batch.column(text_col)
        lettered = pc.fill_null(pc.match_substring_regex(column, r"\pL"), False).to_numpy(zero_copy_only=False)
        words = read_words(column)
        shares = np.zeros((batch.num_rows, max(1, len(model.languages))))
        if model.languages:
            # Words without letters say nothing of the language.
            spoken = np.diff(np.append(words.feature_starts, len(words.features)))[words.codes] > 1 if len(words.codes) else np.zeros(0, bool)
            found = forward_backward(_scores(words, model.weights), model.transitions, words.bounds)[0]
            for i in range(len(model.languages)):
                shares[:, i] = np.bincount(words.rows[spoken], found[spoken, i], batch.num_rows)
        total = shares.sum(axis=1)
        known = lettered & (total > 0)
        best = shares.argmax(axis=1)
        score = np.where(known, shares[np.arange(len(best)), best] / np.where(total > 0, total, 1), 0.0)
        names = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
        yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(names, pa.string()), pa.array(np.clip(score, 0, 1))],
                                         [*(f.name for f in kept), "lang_pred", "score"])

    return map_slices(docs, work, schema, text_col)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: a third of all, by checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model fitted on documents that are not held out.

    Columns: doc_id, held_out, lang_pred, score.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_language_model(training_rows(docs.where(~held_out()).select(F.col("doc_id").alias("id"), "text", "lang")))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
