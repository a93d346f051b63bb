"""Which documents hold a hash that other documents hold too.

Sending one row per hash and document through a shuffle is slow, and a passage
that a third of the corpus repeats would send a third of all documents to one
task.  Here each task first settles what it can see itself: of the documents in
its batch that hold a hash, only the smallest asks the rest of the corpus.  The
questions travel as packed arrays, grouped by range of hashes.  A hash thus
reaches its task once per batch, however many documents repeat it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendlens.llm.text_arrays import mix, within

#: Hashes that a task gathers before it packs and sends them.
PACK = 3_000_000

_ASKS, _SHARED, _SETTLED = 0, 1, 2
Held = tuple[np.ndarray, np.ndarray]


def _groups(hashed: np.ndarray, owner: np.ndarray):
    """Sort by hash; return the order, each group's start and its smallest and largest owner."""
    order = np.argsort(hashed)
    hashed, owner = hashed[order], owner[order]
    start = np.flatnonzero(np.concatenate([[True], hashed[1:] != hashed[:-1]]))
    return hashed, owner, order, start, np.minimum.reduceat(owner, start), np.maximum.reduceat(owner, start)


def _packed(bucket: np.ndarray, hashed: np.ndarray, owner: np.ndarray, state: np.ndarray) -> dict:
    order = np.argsort(bucket, kind="stable")
    bucket, hashed, owner, state = bucket[order], hashed[order], owner[order], state[order]
    cut = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))
    runs = list(zip(cut[:-1], cut[1:]))
    return {
        "bucket": pa.array(bucket[cut[:-1]].astype(np.int32)),
        "hashes": pa.array([hashed[a:b].tobytes() for a, b in runs], pa.binary()),
        "owners": pa.array([owner[a:b].tobytes() for a, b in runs], pa.binary()),
        "states": pa.array([state[a:b].tobytes() for a, b in runs], pa.binary()),
    }


def _send(owner: np.ndarray, hashed: np.ndarray, buckets: int) -> dict:
    hashed, owner, _, start, low, high = _groups(hashed, owner)
    count = np.diff(np.append(start, len(hashed)))
    rest = np.flatnonzero(np.repeat(low != high, count) & (owner != np.repeat(low, count)))
    if len(rest):  # a document may repeat a hash
        _, first = np.unique(within(hashed[rest], owner[rest]), return_index=True)
        rest = rest[first]
    spread = np.uint64(buckets)
    return _packed(
        np.concatenate([(hashed[start] >> np.uint64(33)) % spread, mix(owner[rest].astype(np.uint64)) % spread]),
        np.concatenate([hashed[start], hashed[rest]]),
        np.concatenate([low, owner[rest]]),
        np.concatenate([(low != high).astype(np.uint8), np.full(len(rest), _SETTLED, np.uint8)]),
    )


def shared_hashes(
    docs: DataFrame, held: Callable[[pa.RecordBatch], Iterator[Held]], later_only: bool = False
) -> DataFrame:
    """Rows (owner, hash) for each hash that at least two owners hold.

    ``held`` turns an Arrow batch of ``docs`` into arrays of owners and their
    hashes.  With ``later_only`` the smallest owner of each hash is left out.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[Held] = []
        size = 0
        for batch in batches:
            for owner, hashed in held(batch):
                kept.append((owner, hashed))
                size += len(hashed)
                if size >= PACK:
                    yield pa.RecordBatch.from_pydict(_send(*map(np.concatenate, zip(*kept)), buckets))
                    kept, size = [], 0
        if size:
            yield pa.RecordBatch.from_pydict(_send(*map(np.concatenate, zip(*kept)), buckets))

    def answer(table: pa.Table) -> pa.Table:
        hashed, owner, state = (
            np.concatenate([np.frombuffer(x, kind) for x in table[name].to_pylist()])
            for name, kind in (("hashes", np.uint64), ("owners", np.int64), ("states", np.uint8))
        )
        done = state == _SETTLED
        out = [(owner[done], hashed[done])]
        if not done.all():
            known = state[~done] == _SHARED
            hashed, owner, order, start, low, high = _groups(hashed[~done], owner[~done])
            count = np.diff(np.append(start, len(hashed)))
            if later_only:
                hit = owner != np.repeat(low, count)
            else:
                hit = np.repeat(low != high, count) | known[order]
            out.append((owner[hit], hashed[hit]))
        owner, hashed = map(np.concatenate, zip(*out))
        return pa.table({"owner": owner, "hash": hashed.view(np.int64)})

    packed = docs.mapInArrow(ask, "bucket int, hashes binary, owners binary, states binary")
    return packed.groupBy("bucket").applyInArrow(answer, "owner long, hash long")
