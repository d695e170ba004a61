"""Removal of passages that an earlier document already has.

A passage of ``window`` words counts as repeated if a document with a smaller
doc_id has it too. Hashing every window of the corpus would move more data than
the corpus itself, so windows are first narrowed down by anchors: short word
runs hashed only at positions that belong to a difference cover of a period.
For any two positions of one passage in two documents some shift within the
period puts both on the cover, so every passage shares an anchor. Only windows
around shared anchors are then hashed whole and compared.

Keys travel packed: each task sorts those of its documents, settles the ones
that repeat among them, and sends one entry per remaining key. However many
documents share a passage, its keys' entries number no more than the tasks'
batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import stored
from reviewlens.session import ship_package

#: Difference covers by period: every difference modulo the period occurs between two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}

#: Words whose keys are packed together, and bytes of text per bucket of keys.
UNIT_WORDS = 1 << 20
BUCKET_BYTES = 16 << 20
#: Stands for a NULL doc_id, which counts as larger than any other.
NO_ID = (1 << 63) - 1

PACKED = "bucket int, keys binary, docs binary"


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()  # on bytes: space, \t, \n, \v, \f and \r


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` words, by start."""
    n = max(0, len(hashes) - length + 1)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    total ^= total >> np.uint64(31)
    return total * np.uint64(0xD6E8FEB86659FD93)


def period_for(window: int) -> int:
    """The longest period that leaves anchors of at least half a window."""
    return max(p for p in COVERS if p == 1 or window - p + 1 >= (window + 1) // 2)


def anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the anchors of a document."""
    period = period_for(window)
    keys = run_hashes(hashes, window - period + 1)
    at = np.flatnonzero(np.isin(np.arange(len(keys)) % period, COVERS[period]))
    return at, keys[at]


def near_anchors(hashes: np.ndarray, window: int, shared: np.ndarray) -> np.ndarray:
    """Whether each window of the document holds an anchor with a key in ``shared``."""
    n = max(0, len(hashes) - window + 1)
    at, keys = anchors(hashes, window)
    at = at[np.isin(keys, shared)]
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, np.clip(at - period_for(window) + 1, 0, n), 1)
    np.add.at(steps, np.clip(at + 1, 0, n), -1)
    return np.cumsum(steps)[:n] > 0


def packed(parts: list[tuple[int, np.ndarray]], buckets: int, both_ways: bool) -> Iterator[pa.RecordBatch]:
    """Rows of ``PACKED`` for the keys of some documents.

    A key that several of the documents have is settled for those after the
    first, and with ``both_ways`` for the first as well. Settled keys are dealt
    out by document, the others by key.
    """
    if not parts:
        return
    keys = np.concatenate([k for _, k in parts])
    docs = np.repeat(np.array([d for d, _ in parts], np.int64), [len(k) for _, k in parts])
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    fresh = np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)]
    first = docs[np.maximum.accumulate(np.where(fresh, np.arange(len(keys)), 0))]
    later = docs > first
    if both_ways:
        group = np.cumsum(fresh) - 1
        later = np.bincount(group, later)[group] > 0
    asked = dealt(keys[fresh], docs[fresh], keys[fresh] % np.uint64(buckets))
    known = dealt(keys[later], docs[later], bucket_of(docs[later], buckets))
    rows = pa.concat_tables([asked.append_column("settled", pa.array([False] * len(asked), pa.bool_())),
                             known.append_column("settled", pa.array([True] * len(known), pa.bool_()))])
    yield from rows.combine_chunks().to_batches()


def bucket_of(docs: np.ndarray, buckets: int) -> np.ndarray:
    """A bucket for each doc_id, spread evenly whatever steps the ids come in."""
    mixed = docs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(32)) % np.uint64(buckets)


def dealt(keys: np.ndarray, docs: np.ndarray, where: np.ndarray) -> pa.Table:
    """One row (bucket, keys, docs) with packed arrays for each bucket in ``where``."""
    order = np.argsort(where, kind="stable")
    keys, docs = keys[order], docs[order]
    buckets, starts = np.unique(where[order], return_index=True)
    spans = list(zip(starts, [*starts[1:], len(keys)]))
    return pa.table({"bucket": pa.array(buckets.astype(np.int32), pa.int32()),
                     "keys": pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
                     "docs": pa.array([docs[a:b].tobytes() for a, b in spans], pa.binary())})


def found_in_others(docs: DataFrame, keys_of: Callable[[dict], np.ndarray], buckets: int, both_ways: bool) -> DataFrame:
    """(doc, found), a row per document: the keys of each document that a smaller one has, with ``both_ways`` any other one.

    ``keys_of`` gives the keys of a row of ``docs``, whose first column is the document's id.
    """
    name = docs.columns[0]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch.column(c)[k].as_py() for c in batch.schema.names}
                keys = keys_of(row)
                if len(keys):
                    parts.append((row[name], keys))
                    size += len(keys)
                if size >= UNIT_WORDS:
                    yield from packed(parts, buckets, both_ways)
                    parts, size = [], 0
        yield from packed(parts, buckets, both_ways)

    def compare(table: pa.Table) -> pa.Table:
        """Of the entries of equal keys find those that an earlier document settles; deal them out by document."""
        keys, ids = unpacked(table.filter(pc.invert(table["settled"])))
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        fresh = np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)]
        group = np.cumsum(fresh) - 1
        later = ids > ids[fresh][group]
        if both_ways:
            later = np.bincount(group, later)[group] > 0
        known_keys, known_ids = unpacked(table.filter(table["settled"]))
        keys, ids = np.concatenate((keys[later], known_keys)), np.concatenate((ids[later], known_ids))
        return dealt(keys, ids, bucket_of(ids, buckets))

    def gather(table: pa.Table) -> pa.Table:
        keys, ids = unpacked(table)
        each, number = np.unique(ids, return_inverse=True)
        return pa.table({"doc": pa.array(each, pa.int64()), "found": dealt(keys, ids, number)["keys"]})

    return (docs.mapInArrow(pack, f"{PACKED}, settled boolean").groupBy("bucket").applyInArrow(compare, PACKED)
            .groupBy("bucket").applyInArrow(gather, "doc bigint, found binary"))


def unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The keys and documents of packed rows."""
    return (np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64),
            np.frombuffer(b"".join(table["docs"].to_pylist()), np.int64))


def _keys(found: bytes | None) -> np.ndarray:
    return np.frombuffer(found or b"", np.uint64)


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) for every row of ``docs`` (doc_id, text).

    A word is removed if a run of ``window`` words around it also stands in a
    document with a smaller doc_id; repeats inside one document stay. Kept
    words are joined by single spaces. NULL and blank texts have no words.
    Rows that share a doc_id do not count as each other's predecessors, and a
    NULL doc_id comes after all others.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // BUCKET_BYTES + 1

    shared = found_in_others(texts, lambda r: np.unique(anchors(word_hashes(split_words(r["text"])), window)[1]),
                             buckets, both_ways=True)

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finish documents without shared anchors; for the others note which windows to compare."""
        for batch in batches:
            marks = []
            for text, found in zip(batch.column("text"), batch.column("found"), strict=True):
                keys = _keys(found.as_py())
                near = near_anchors(word_hashes(split_words(text.as_py())), window, keys) if len(keys) else np.zeros(0, bool)
                marks.append(np.packbits(near).tobytes() if near.any() else None)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("text"), pa.array(marks, pa.binary())],
                                             ["doc", "text", "near"])

    narrowed = stored(texts.join(shared.hint("shuffle_hash"), "doc", "left")
                      .mapInArrow(narrow, "doc bigint, text string, near binary"), "narrowed-texts")

    def window_keys(row: dict) -> np.ndarray:
        keys = run_hashes(word_hashes(split_words(row["text"])), window)
        return np.unique(keys[np.unpackbits(np.frombuffer(row["near"], np.uint8), count=len(keys)).astype(bool)])

    repeated = found_in_others(narrowed.where("near is not null"), window_keys, buckets, both_ways=False)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, found in zip(batch.column("text"), batch.column("found"), strict=True):
                words, keys = split_words(text.as_py()), _keys(found.as_py())
                gone = np.zeros(len(words) + 1, np.int64)
                if len(keys):
                    starts = np.flatnonzero(np.isin(run_hashes(word_hashes(words), window), keys))
                    np.add.at(gone, starts, 1)
                    np.add.at(gone, starts + window, -1)
                gone = np.cumsum(gone)[:-1] > 0
                sizes.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join([w for w, g in zip(words, gone, strict=True) if not g] if gone.any() else words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc", "n_words", "n_removed", "kept_text"])

    schema = "doc bigint, n_words bigint, n_removed bigint, kept_text string"
    untouched = narrowed.where("near is null").select("doc", "text", F.lit(None).cast("binary").alias("found"))
    touched = narrowed.where("near is not null").select("doc", "text").join(repeated.hint("shuffle_hash"), "doc", "left")
    done = untouched.union(touched.select("doc", "text", "found")).mapInArrow(cut, schema)
    return done.select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "n_words", "n_removed", "kept_text")
