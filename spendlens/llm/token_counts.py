"""Count the sub-word pieces of documents without cutting them out.

Each word is split greedily: take the longest piece of the vocabulary that the
rest starts with, again and again.  The vocabulary is a trie.  Where the trie has
no next step, a failure link leads to the node for what is left after the pieces
that are certain by then, and how many those are is stored with the link.  So
each byte of a word is looked at once, however long the pieces are.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import text_arrays as ta
from spendlens.llm.tables import documents, map_batches

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_vocabulary(path: str) -> list[bytes]:
    """Pieces from a rank file: one base64 piece and its rank per line."""
    with open(path, "rb") as file:
        return [base64.b64decode(line.split()[0]) for line in file if line.strip()]


@dataclass
class PieceTrie:
    """Edges are sorted keys ``node * 256 + byte``; node 0 is the root."""

    edges: np.ndarray
    target: np.ndarray
    fail: np.ndarray
    popped: np.ndarray

    def step(self, node: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The next node, or -1 without an edge."""
        key = node * 256 + byte
        at = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
        return np.where(self.edges[at] == key, self.target[at], -1)

    def count(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The number of pieces in a space followed by each stretch of ``data``."""
        node = np.full(len(start), self.step(np.zeros(1, np.int64), np.array([0x20]))[0])
        total = np.zeros(len(start), np.int64)
        active, at = np.arange(len(start)), start.copy()
        while len(active):
            byte = data[at[active]].astype(np.int64)
            to = self.step(node[active], byte)
            stuck = np.flatnonzero(to < 0)
            while len(stuck):
                who = active[stuck]
                total[who] += self.popped[node[who]]
                node[who] = self.fail[node[who]]
                to[stuck] = self.step(node[who], byte[stuck])
                stuck = stuck[to[stuck] < 0]
            node[active] = to
            at[active] += 1
            active = active[at[active] < end[active]]
        while (left := np.flatnonzero(node)).size:
            total[left] += self.popped[node[left]]
            node[left] = self.fail[node[left]]
        return total


def build_trie(pieces: list[bytes]) -> PieceTrie:
    """Link the pieces; every single byte must be one, so that no word is unknown."""
    children: list[dict[int, int]] = [{}]
    is_piece = [False]
    for piece in set(pieces) | {bytes([b]) for b in range(256)}:
        node = 0
        for byte in piece:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                is_piece.append(False)
            node = children[node][byte]
        is_piece[node] = True
    fail, popped = [0] * len(children), [0] * len(children)
    queue = [(0, byte, node) for byte, node in children[0].items()]
    for parent, byte, node in queue:
        queue += [(node, b, n) for b, n in children[node].items()]
        if is_piece[node]:
            popped[node] = 1
            continue
        at, count = fail[parent], popped[parent]
        while byte not in children[at]:
            count += popped[at]
            at = fail[at]
        fail[node], popped[node] = children[at][byte], count
    edges = sorted((n * 256 + byte, to) for n, own in enumerate(children) for byte, to in own.items())
    keys, target = np.array(edges, dtype=np.int64).T.copy()
    return PieceTrie(keys, target, np.array(fail), np.array(popped))


def count_pieces(docs: DataFrame, pieces: list[bytes]) -> DataFrame:
    """Rows (doc_id, n_words, n_tokens), one per input row.

    Words are split at white space and each counts with one space before it.
    Null and empty texts have no tokens.
    """
    trie = build_trie(pieces)

    def count(batch: pa.RecordBatch) -> Iterator[dict]:
        for block in ta.blocks(batch["text"]):
            found = ta.words(block)
            _, first, same = np.unique(ta.hashes(block.data, found), return_index=True, return_inverse=True)
            length = trie.count(block.data, found.start[first], found.end[first])[same]
            total = np.concatenate([[0], np.cumsum(length)])[found.owner]
            yield {
                "doc_id": batch["doc_id"].slice(block.first, len(block)),
                "n_words": found.counts(),
                "n_tokens": np.diff(total),
            }

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), count, "doc_id long, n_words long, n_tokens long"
    )


def token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The length of every document in sub-word pieces.

    ``vocabulary`` is a rank file that the driver can read; by default the one in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return count_pieces(documents(spark, tables_dir), read_vocabulary(path))
