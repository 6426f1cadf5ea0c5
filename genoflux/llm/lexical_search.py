"""Ranked search for the documents that share the rarest words with each query.

A document's score for a term grows with the term's occurrences ``tf`` and falls with the
document's normaliser ``m``, which is 100 for a document of average length. Weights, normalisers
and scores are integers, so results don't depend on the order of additions.

Each task builds an index of its documents: those with equal normaliser form a stratum, and a
term's postings lie by stratum and, within it, by tf from the highest down. All documents of a
stratum with the same tf have the same impact, which is computed once. The first impact of each
term bounds every score of the stratum, so a query visits the strata with the highest bounds
first and leaves out those that can't reach its best results. Only these leave the task.

Queries are answered in blocks of bounded size, each in one pass over the documents. Terms that
no query of the block asks for are counted, but not indexed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from genoflux.llm.text_arrays import binary_array, map_slices, ragged_take, text_bytes
from genoflux.session import cut_lineage

QUERY_BLOCK_BYTES = 8_000_000
INDEXED_POSTINGS = 2_000_000  # of the documents that a task indexes at a time
FIRST_VISIT = 16  # documents in the strata visited first, as a multiple of the results wanted

# Digits, letters and everything outside ASCII belong to a term; A-Z are lowered.
TERM_BYTE = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def terms(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of a text column, one after the other, and the row of each."""
    data, offsets = text_bytes(column)
    inside = TERM_BYTE[data]
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:-1] = ~inside[:-1]
    fresh[offsets] = True
    starts = np.flatnonzero(fresh[:-1] & inside)
    packed = np.concatenate(([0], np.cumsum(inside)))
    return binary_array(LOWER[data[inside]], np.append(packed[starts], packed[-1])), np.searchsorted(offsets, starts, side="right") - 1


def count_terms(docs: DataFrame, vocabulary: pa.Array, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its number of terms and how often it holds those of ``vocabulary``.

    Columns: id, n_terms, codes and counts (32-bit integers; a code is a place in the vocabulary).
    """
    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found, rows = terms(batch.column("text"))
        codes = pc.index_in(found, value_set=vocabulary)
        known = codes.is_valid().to_numpy(zero_copy_only=False)
        keys, counts = np.unique(rows[known] * len(vocabulary) + codes.drop_null().to_numpy(), return_counts=True)
        of_row, code = np.divmod(keys, max(1, len(vocabulary)))
        places = 4 * np.searchsorted(of_row, np.arange(batch.num_rows + 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(np.bincount(rows, minlength=batch.num_rows).astype(np.int64)),
             *(binary_array(x.astype("<i4").view(np.uint8), places).cast(pa.binary()) for x in (code, counts))],
            ["id", "n_terms", "codes", "counts"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_slices(rows, count, f"id {rows.schema['id'].dataType.simpleString()}, n_terms long, codes binary, counts binary")


def _document_frequencies(counted: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, np.int64)
        for batch in batches:
            found += np.bincount(text_bytes(batch.column("codes"))[0].view("<i4"), minlength=size)
        code = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(found[code])], ["code", "n"])

    found = np.zeros(size, np.int64)
    for row in counted.select("codes").mapInArrow(add, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).collect():
        found[row.code] = row.n
    return found


class StratifiedIndex:
    """Postings of some documents by term, stratum (documents of equal normaliser) and tf."""

    def __init__(self, normalisers: np.ndarray, documents: np.ndarray, codes: np.ndarray, counts: np.ndarray, size: int):
        self.strata, stratum = np.unique(normalisers, return_inverse=True)
        self.documents_of = np.bincount(stratum, minlength=len(self.strata))
        self.n_documents = len(normalisers)
        order = np.lexsort((-counts, stratum[documents], codes))
        self.documents, codes, counts = documents[order], codes[order], counts[order]
        strata = stratum[self.documents]
        new_part = np.ones(len(codes), bool)
        new_part[1:] = (codes[1:] != codes[:-1]) | (strata[1:] != strata[:-1])
        new_group = new_part.copy()
        new_group[1:] |= counts[1:] != counts[:-1]
        groups = np.flatnonzero(new_group)
        impact = 1_000_000_000 * counts[groups] // (1000 * counts[groups] + 8 * self.strata[strata[groups]])
        self.impacts = np.repeat(impact, np.diff(np.append(groups, len(codes))))
        # A part is a term's postings in one stratum.
        self.parts = np.flatnonzero(new_part)
        self.part_sizes = np.diff(np.append(self.parts, len(codes)))
        self.part_strata = strata[self.parts]
        self.term_parts = np.searchsorted(codes[self.parts], np.arange(size + 1))

    def best(self, codes: np.ndarray, weights: np.ndarray, k: int, order: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents and their scores; ``order`` decides between equal ones.

        Documents that can't reach ``least`` may be left out.
        """
        first, last = self.term_parts[codes], self.term_parts[codes + 1]
        parts = ragged_take(np.arange(len(self.parts)), first, last - first)
        weights = np.repeat(weights, last - first)
        bounds = np.zeros(len(self.strata), np.int64)
        np.add.at(bounds, self.part_strata[parts], weights * self.impacts[self.parts[parts]])
        by_bound = np.argsort(-bounds, kind="stable")
        scores = np.zeros(self.n_documents, np.int64)
        cut = int(np.searchsorted(np.cumsum(self.documents_of[by_bound]), FIRST_VISIT * k)) + 1
        for strata in (by_bound[:cut], by_bound[cut:]):
            visited = np.zeros(len(self.strata), bool)
            visited[strata[bounds[strata] >= max(1, least)]] = True
            here = visited[self.part_strata[parts]]
            starts, sizes = self.parts[parts[here]], self.part_sizes[parts[here]]
            np.add.at(scores, ragged_take(self.documents, starts, sizes),
                      ragged_take(self.impacts, starts, sizes) * np.repeat(weights[here], sizes))
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
        found = np.flatnonzero(scores >= max(1, least))
        found = found[np.lexsort((order[found], -scores[found]))][:k]
        return found, scores[found]


def _search_block(docs: DataFrame, queries: pa.Table, query_id_type: str, k: int, id_col: str, text_col: str) -> DataFrame:
    found, rows = terms(queries.column("text").combine_chunks())
    coded = found.dictionary_encode()
    vocabulary, size = coded.dictionary, len(coded.dictionary)
    keys, repeats = np.unique(rows * max(1, size) + coded.indices.to_numpy(), return_counts=True)
    query, code = np.divmod(keys, max(1, size))
    bounds = np.searchsorted(query, np.arange(queries.num_rows + 1))

    counted = cut_lineage(count_terms(docs, vocabulary, id_col, text_col))
    n, total = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in _document_frequencies(counted, size).tolist()], np.int64)
    ids = queries.column("id").combine_chunks()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.zeros(queries.num_rows, np.int64)
        held, postings = [], 0
        for batch in batches:
            held.append(batch)
            postings += len(text_bytes(batch.column("codes"))[0]) // 4
            if postings >= INDEXED_POSTINGS:
                yield results(pa.Table.from_batches(held).combine_chunks(), least)
                held, postings = [], 0
        if held:
            yield results(pa.Table.from_batches(held).combine_chunks(), least)

    def results(part: pa.Table, least: np.ndarray) -> pa.RecordBatch:
        doc_ids = part.column("id").combine_chunks()
        codes, offsets = text_bytes(part.column("codes").combine_chunks())
        counts, _ = text_bytes(part.column("counts").combine_chunks())
        normalisers = 25 + 75 * part.column("n_terms").to_numpy() * n // total
        index = StratifiedIndex(normalisers, np.repeat(np.arange(len(doc_ids)), np.diff(offsets) // 4),
                                codes.view("<i4").astype(np.int64), counts.view("<i4").astype(np.int64), size)
        order = np.empty(len(doc_ids), np.int64)
        order[pc.sort_indices(doc_ids).to_numpy()] = np.arange(len(doc_ids))
        of_query, documents, scores = [], [], []
        for q in range(queries.num_rows):
            asked = slice(bounds[q], bounds[q + 1])
            best, score = index.best(code[asked], weight[code[asked]] * repeats[asked], k, order, int(least[q]))
            if len(best) == k:
                least[q] = max(least[q], score[-1])
            of_query.append(np.full(len(best), q)), documents.append(best), scores.append(score)
        asked = pa.array(np.concatenate(of_query))
        return pa.RecordBatch.from_arrays([asked, ids.take(asked), doc_ids.take(pa.array(np.concatenate(documents))), pa.array(np.concatenate(scores))],
                                          ["query", "query_id", "id", "score"])

    id_type = counted.schema["id"].dataType.simpleString()
    candidates = counted.where("octet_length(codes) > 0").mapInArrow(
        search, f"query long, query_id {query_id_type}, id {id_type}, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return candidates.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                     query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of each query, equal scores by ascending id.

    Columns: query_id, rank (from 1), id, score (above 0). Queries without a term that some
    document holds give no rows, and so do empty tables. Queries that share an id are answered
    one by one, and so are documents that share one.
    """
    asked = queries.select(F.col(query_id_col).alias("id"), F.col(query_text_col).alias("text"))
    size = asked.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = -(-size // QUERY_BLOCK_BYTES) or 1
    block, id_type = F.pmod(F.xxhash64("id", "text"), F.lit(blocks)), asked.schema["id"].dataType.simpleString()
    return reduce(DataFrame.unionByName, [
        _search_block(docs, asked.where(block == b).toArrow(), id_type, k, id_col, text_col) for b in range(blocks)])


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item: item_id, rank, doc_id, score."""
    found = search_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
