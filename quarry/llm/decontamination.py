"""Passages of test items in training documents, found through a positional inverted index.

The index is a table with one row for each segment, which is a few megabytes of
consecutive documents.  It stores the positions of every term of the segment.
A test window is looked up from its rarest term: its positions, less the term's
place in the window, are where the window could begin; the lists of the next
rarest terms are intersected with those, until nothing is left or all terms
agree.  Documents are numbered with gaps between them, so no match spans two.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import ALPHANUMERIC, Texts, sliced
from quarry.session import cut_lineage
from quarry.sources.tables import read_table

WINDOW = 10
SLACK = 0
# Test texts are searched so many bytes at a time; their terms are sent to every task.
SEARCH_BYTES = 4 << 20


class Searched(NamedTuple):
    """Test items as sequences of term numbers, cut into windows."""

    names: list[str | None]
    terms: np.ndarray     # hashes in order
    windows: np.ndarray   # term numbers, a row for each window; short ones end in len(terms)
    lengths: np.ndarray
    owners: np.ndarray    # item of each window


def searched(names: list[str | None], texts: list[str | None], window: int) -> Searched:
    """Every run of ``window`` words of each text; a text of fewer words, but not none, is one window."""
    hashes, lengths, owners = [], [], []
    for first, data, offsets in sliced(pa.array(texts, pa.string())):
        t = Texts(data, offsets, ALPHANUMERIC)
        for k in np.flatnonzero(t.counts).tolist():
            words = t.hashes[t.bounds[k]:t.bounds[k + 1]]
            for start in range(max(1, len(words) - window + 1)):
                piece = words[start:start + window]
                hashes.append(piece)
                lengths.append(len(piece))
                owners.append(first + k)
    flat = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
    terms, numbers = np.unique(flat, return_inverse=True)
    lengths = np.array(lengths, np.int64)
    rows = np.full((len(lengths), window), len(terms))
    rows[np.arange(window) < lengths[:, None]] = numbers
    return Searched(names, terms, rows, lengths, np.array(owners, np.int64))


def positional_index(docs: DataFrame, gap: int, terms: np.ndarray | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row for each segment of ``docs``: its documents, and the sorted positions of each term.

    With ``terms`` only those are stored.  ``starts`` has the position of each
    document's first word and, at the end, the position after the last gap.
    """
    wanted = None if terms is None else docs.sparkSession.sparkContext.broadcast(terms)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, data, offsets in sliced(batch.column(1)):
                t = Texts(data, offsets, ALPHANUMERIC)
                place = np.arange(len(t.hashes)) + gap * t.owners
                hashes = t.hashes
                if wanted is not None:
                    held = np.zeros(len(hashes), bool)
                    if len(wanted.value):
                        at = np.searchsorted(wanted.value, hashes)
                        held = wanted.value[np.minimum(at, len(wanted.value) - 1)] == hashes
                    hashes, place = hashes[held], place[held]
                order = np.argsort(hashes, kind="stable")
                found, counts = np.unique(hashes, return_counts=True)
                starts = t.bounds + gap * np.arange(t.n + 1)
                segment += 1
                yield pa.record_batch([
                    pa.array([segment]), pa.array([batch.column(0).slice(first, t.n).to_pylist()],
                                                  pa.list_(batch.schema.types[0])),
                    *(pa.array([x.tobytes()], pa.binary()) for x in (
                        t.counts.astype(np.uint32), starts.astype(np.uint32), found,
                        np.r_[0, np.cumsum(counts)].astype(np.uint32), place[order].astype(np.uint32)))],
                    ["segment", "ids", "n_words", "starts", "terms", "bounds", "positions"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        rows, f"segment long, ids array<{kind}>, n_words binary, starts binary, terms binary, "
              "bounds binary, positions binary")


def window_starts(lists: list[np.ndarray], slack: int) -> np.ndarray:
    """Where a window begins, from the positions of its terms in window order.

    With ``slack``, every term may stand up to so many words from its place.
    """
    order = sorted(range(len(lists)), key=lambda k: len(lists[k]))
    begins = np.unique(lists[order[0]].astype(np.int64)[:, None] + np.arange(-slack, slack + 1) - order[0])
    for k in order[1:]:
        if not len(begins):
            break
        at = np.searchsorted(lists[k], begins + (k - slack))
        near = lists[k][np.minimum(at, len(lists[k]) - 1)].astype(np.int64)
        begins = begins[(at < len(lists[k])) & (np.abs(near - begins - k) <= slack)]
    return begins


def matches(index: DataFrame, items: Searched, slack: int = SLACK) -> DataFrame:
    """``(segment, ordinal, items, spans)``: per document the items found and the word spans that they cover.

    With ``slack`` 0 matches are exact phrases, otherwise proximity matches.  A
    match belongs to the document that holds its terms; spans end where the document does.
    """
    shared = index.sparkSession.sparkContext.broadcast(items)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, terms, windows, lengths, owners = shared.value
        for batch in batches:
            for segment, *blobs in zip(*(c.to_pylist() for c in batch.columns)):
                starts, bounds, positions, counts = (np.frombuffer(blobs[k], np.uint32) for k in (0, 2, 3, 4))
                found = np.frombuffer(blobs[1], np.uint64)
                if not len(found) or not len(terms):
                    continue
                at = np.minimum(np.searchsorted(found, terms), len(found) - 1)
                present = np.r_[found[at] == terms, True]
                hits: dict[int, list[tuple[int, int, int]]] = {}
                for w in np.flatnonzero(present[windows].all(axis=1)).tolist():
                    size = int(lengths[w])
                    begins = window_starts([positions[bounds[k]:bounds[k + 1]]
                                            for k in at[windows[w, :size]]], slack)
                    # A match may begin up to ``slack`` before its document, and the gaps are longer than that.
                    inside = np.searchsorted(starts, begins + slack, "right") - 1
                    for doc, begin in zip(inside.tolist(), begins.tolist()):
                        begin -= int(starts[doc])
                        hits.setdefault(doc, []).append((max(begin, 0), min(begin + size, int(counts[doc])), int(owners[w])))
                if hits:
                    yield pa.record_batch([
                        pa.array([segment] * len(hits)), pa.array(list(hits), pa.int64()),
                        pa.array([sorted({names[k] for *_, k in h} - {None}) for h in hits.values()],
                                 pa.list_(pa.string())),
                        pa.array([[{"first": a, "end": b} for a, b in merged(h)] for h in hits.values()],
                                 pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])))],
                        ["segment", "ordinal", "items", "spans"])

    return index.select("segment", "starts", "terms", "bounds", "positions", "n_words").mapInArrow(
        rows, "segment long, ordinal long, items array<string>, spans array<struct<first: long, end: long>>")


def merged(spans: list[tuple]) -> list[list[int]]:
    """Union of spans as separate ones in order."""
    out: list[list[int]] = []
    for first, end, *_ in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return out


def matched_documents(docs: DataFrame, items: DataFrame, window: int, slack: int, id_col: str,
                      text_col: str) -> tuple[DataFrame, DataFrame]:
    """The stored index of ``docs``, and ``(segment, ordinal, items, n_hit)`` of its documents with matches."""
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // SEARCH_BYTES) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))

    def load(k: int) -> Searched:
        rows = items.filter(part == k).distinct().collect()
        return searched([r["item_id"] for r in rows], [r["text"] for r in rows], window)

    only = load(0) if parts == 1 else None
    index = cut_lineage(positional_index(docs, window + 2 * slack + 1, only and only.terms, id_col, text_col))
    found = matches(index, only or load(0), slack)
    for k in range(1, parts):
        found = found.union(matches(index, load(k), slack))
    return index, found.groupBy("segment", "ordinal").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        covered(F.array_sort(F.flatten(F.collect_list("spans")))).alias("n_hit"))


def contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = SLACK,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs``: its words, the words inside test windows, and the items (``item_id``, ``text``).

    A null text has no words; an item without words finds nothing; an item
    without an id marks words but isn't listed.  Repeated rows are all kept.
    """
    index, found = matched_documents(docs, items, window, slack, id_col, text_col)
    hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    names = F.coalesce("items", F.array().cast("array<string>"))
    return (documents_of(index, docs.schema[id_col].dataType.simpleString())
            .join(found, ["segment", "ordinal"], "left")
            .select(F.col("id").alias(id_col), "n_words", F.least(hit, "n_words").alias("n_hit"), names.alias("items")))


def without_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """``docs`` without the rows that hold a window of ``items``.

    Rows are told apart by ``doc_id`` and a hash of the text.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_key"))
    keyed = docs.withColumn("_row", key)
    index, found = matched_documents(keyed, items, window, slack, "_row", "text")
    kind = keyed.schema["_row"].dataType.simpleString()
    gone = documents_of(index, kind).join(found, ["segment", "ordinal"]).select(
        F.col("id.doc_id").alias("gone_id"), F.col("id.text_key").alias("gone_key")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.col("_row.text_key") == F.col("gone_key"))
    return keyed.join(gone, same, "left_anti").drop("_row")


def covered(spans):
    """Words in the union of sorted spans."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(spans, start, lambda acc, s: F.struct(
        (acc["n"] + F.greatest(s["end"] - F.greatest(s["first"], acc["end"]), F.lit(0))).alias("n"),
        F.greatest(acc["end"], s["end"]).alias("end")), lambda acc: acc["n"])


def documents_of(index: DataFrame, kind: str) -> DataFrame:
    """``(segment, ordinal, id, n_words)`` of every indexed document."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, segment in enumerate(batch.column(0).to_pylist()):
                ids = batch.column(1).slice(k, 1).flatten()
                counts = np.frombuffer(batch.column(2)[k].as_py(), np.uint32).astype(np.int64)
                yield pa.record_batch([pa.array([segment] * len(ids)), pa.array(np.arange(len(ids))), ids,
                                       pa.array(counts)], ["segment", "ordinal", "id", "n_words"])

    return index.select("segment", "ids", "n_words").mapInArrow(
        rows, f"segment long, ordinal long, id {kind}, n_words long")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its overlap with the benchmark's items, in windows of ten words."""
    found = contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
