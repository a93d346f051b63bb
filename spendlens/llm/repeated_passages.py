"""Remove passages that an earlier document already contains.

Two texts that share a run of ``window`` words can be aligned in any way, so
hashing every position would be the plain approach.  A difference cover needs
fewer: it is a set of positions modulo a period such that for any two starting
points some common shift puts both on a cover position.  Hashing only the
shorter windows at cover positions (3 of 7) is therefore enough to meet in at
least one common anchor per shared run.  Anchors that several documents hold are
then extended to full windows, which alone decide what is removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import text_arrays as ta
from spendlens.llm.shared_hashes import shared_hashes
from spendlens.llm.tables import documents, key_of, map_batches, stage

PERIOD = 7
#: Differences of these cover every shift modulo 7.
COVER = (0, 1, 3)


def _anchors(hashed: np.ndarray, found: ta.Spans, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that start on a cover position, counted from the start of each text."""
    keys, start = ta.windows(hashed, found, size)
    place = (start - np.repeat(found.owner[:-1], found.counts())[start]) % PERIOD
    on = np.isin(place, COVER)
    return keys[on], start[on]


def _listed(column: pa.Array, block: ta.Block) -> tuple[np.ndarray, np.ndarray]:
    """The listed hashes of a block's texts, and the text each belongs to."""
    part = column.slice(block.first, len(block))
    values = part.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    length = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return values, np.repeat(np.arange(len(block)), length)


def _marked(keys: np.ndarray, texts: np.ndarray, listed: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Which keys are listed for their own text."""
    return ta.is_in(ta.within(keys, texts), np.unique(ta.within(*listed)))


def repeated_windows(docs: DataFrame, window: int = 13) -> DataFrame:
    """Rows (owner, hashes): the word windows of each document that also start in a smaller one.

    ``docs`` has ``key`` (long) and ``text``.
    """
    size = window - PERIOD + 1
    if size < 1:
        raise ValueError(f"window must be at least {PERIOD} words")

    def anchors(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        key = batch["key"].to_numpy()
        for block in ta.blocks(batch["text"]):
            found = ta.words(block)
            keys, start = _anchors(ta.hashes(block.data, found), found, size)
            yield key[block.first + found.texts()[start]], keys

    def extended(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        key = batch["key"].to_numpy()
        for block in ta.blocks(batch["text"]):
            found = ta.words(block)
            hashed, texts = ta.hashes(block.data, found), found.texts()
            keys, start = _anchors(hashed, found, size)
            start = start[_marked(keys, texts[start], _listed(batch["hashes"], block))]
            near = np.zeros(len(hashed) + 1, dtype=bool)
            for shift in range(PERIOD):
                near[np.maximum(start - shift, 0)] = True
            keys, start = ta.windows(hashed, found, window)
            keys, start = keys[near[start]], start[near[start]]
            yield key[block.first + texts[start]], keys

    def per_document(hashes: DataFrame) -> DataFrame:
        return hashes.groupBy("owner").agg(F.collect_list("hash").alias("hashes"))

    common = stage(per_document(shared_hashes(docs, anchors)), "passage-anchors")
    near = docs.join(common, docs["key"] == common["owner"]).select("key", "text", "hashes")
    return stage(per_document(shared_hashes(near, extended, later_only=True)), "repeated-windows")


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Drop each word that lies in a run of ``window`` words which a smaller ``doc_id`` contains.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept`` (the remaining words
    joined by one space) and ``kept_sha256``, one row per input row.  A null text
    has no words.  Rows without a ``doc_id`` come after all others and do not
    remove words from each other; nor do rows that share a ``doc_id``.
    """
    own = docs.select("doc_id", key_of().alias("key"), "text")
    repeats = repeated_windows(own.select("key", "text"), window)

    def finish(batch: pa.RecordBatch) -> Iterator[dict]:
        for block in ta.blocks(batch["text"]):
            found = ta.words(block)
            hashed, texts = ta.hashes(block.data, found), found.texts()
            listed = _listed(batch["hashes"], block)
            gone = np.zeros(len(hashed), dtype=bool)
            if len(listed[0]):
                keys, start = ta.windows(hashed, found, window)
                gone = ta.covered(start[_marked(keys, texts[start], listed)], window, len(hashed))
            kept = _joined(block.data, found, ~gone)
            yield {
                "doc_id": batch["doc_id"].slice(block.first, len(block)),
                "n_words": found.counts(),
                "n_removed": np.bincount(texts[gone], minlength=len(block)),
                "kept": pa.array(kept, pa.binary()).cast(pa.string()),
                "kept_sha256": [hashlib.sha256(x).hexdigest() for x in kept],
            }

    joined = own.join(repeats, own["key"] == repeats["owner"], "left").select("doc_id", "text", "hashes")
    return map_batches(
        joined, finish, "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string"
    )


def _joined(data: np.ndarray, found: ta.Spans, keep: np.ndarray) -> list[bytes]:
    """The kept words of each text, joined by one space."""
    start, length = found.start[keep], (found.end - found.start)[keep] + 1
    before = np.concatenate([[0], np.cumsum(length)])
    at = np.arange(before[-1]) + np.repeat(start - before[:-1], length)
    out = np.append(data, np.uint8(0x20))[at]
    out[before[1:] - 1] = 0x20
    words_before = np.concatenate([[0], np.cumsum(keep)])[found.owner]
    edge, out = before[words_before], out.tobytes()
    return [out[a : max(a, b - 1)] for a, b in zip(edge[:-1], edge[1:])]


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document once passages of earlier documents are gone."""
    return remove_repeated_passages(documents(spark, tables_dir)).drop("kept")
