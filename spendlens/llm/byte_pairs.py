"""Encode documents as byte-pair tokens, and decode them again.

A byte-pair vocabulary ranks its tokens.  By definition, a piece of text is encoded
by joining the neighbouring pair of lowest rank, again and again.  The same tokens
come out of a table with one entry per prefix of the piece: the last token of that
prefix's encoding.  There is exactly one token that ends the prefix and stays apart
from the last token of what comes before it, so the table fills from left to right
in one pass, never joins anything twice, and can be continued when bytes are
appended or repaired around an edit.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import text_arrays as ta
from spendlens.llm.tables import documents, map_batches

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: How these vocabularies split a text into pieces before encoding each by itself.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space, then other characters.  A piece never goes on from these into white space,
#: so each such word can be split and encoded by itself.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

#: Characters of a text that are split into words at once.
SECTION = 1 << 20
#: Beyond how many words, pieces and pairs of tokens a Python worker starts to remember afresh.
REMEMBERED = 300_000
PAIRS = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with one base64 token and its rank per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(line.split()[0]): int(line.split()[1]) for line in file if line.strip()}


class Beginning(dict):
    """The longest ending of the bytes so far that begins a token.

    Holds by next byte the beginning that follows, and the tokens that end there,
    longest first: for each its length, its rank and which tokens can stand before it.
    """

    def __init__(self, vocabulary: Vocabulary, data: bytes):
        self.vocabulary, self.data = vocabulary, data

    def __missing__(self, byte: int):
        following = self.vocabulary.beginning(self.data + bytes([byte]))
        data, ranks = following.data, self.vocabulary.ranks
        tokens = [data[k:] for k in range(len(data)) if data[k:] in ranks]
        self[byte] = following, [(len(t), ranks[t], self.vocabulary.before(t)) for t in tokens]
        return self[byte]


class Before(dict):
    """Whether a token with the given rank can stand before this one without being joined to it."""

    def __init__(self, vocabulary: Vocabulary, token: bytes):
        self.vocabulary, self.token = vocabulary, token

    def __missing__(self, rank: int) -> bool:
        self.vocabulary.count_pair()
        self[rank] = self.vocabulary.stay_apart(self.vocabulary.tokens[rank], self.token)
        return self[rank]


class Vocabulary:
    """The tokens, which of them end where, and which can stand next to each other.

    What is found out is kept: at most one entry per token beginning and next byte,
    and ``PAIRS`` pairs of tokens.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.reach = max(map(len, ranks))
        self._beginnings: dict[bytes, Beginning | None] = dict.fromkeys(
            token[:k] for token in ranks for k in range(len(token) + 1)
        )
        self._before: dict[bytes, Before] = {}
        self._pairs = 0
        self._growth: dict[tuple[bytes, int], list[tuple[bytes, float]]] = {}

    def beginning(self, data: bytes) -> Beginning:
        data = data[-self.reach :]
        data = next(data[k:] for k in range(len(data) + 1) if data[k:] in self._beginnings)
        found = self._beginnings[data]
        if found is None:
            found = self._beginnings[data] = Beginning(self, data)
        return found

    def before(self, token: bytes) -> Before:
        return self._before.setdefault(token, Before(self, token))

    def count_pair(self) -> None:
        self._pairs += 1
        if self._pairs > PAIRS:
            self._pairs = 1
            for known in self._before.values():
                known.clear()

    def _halves(self, token: bytes) -> list[bytes]:
        """The two tokens that are joined last when the token is put together."""
        parts = [token[k : k + 1] for k in range(len(token))]
        while len(parts) > 2:
            ranks = [self.ranks.get(a + b, inf) for a, b in zip(parts, parts[1:])]
            at = ranks.index(min(ranks))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _steps(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """How the part at one end of a token grows: each part and the rank at which it is joined on."""
        key = (token, side)
        if key not in self._growth:
            steps = [(token, inf)]
            if len(token) > 1:
                halves = self._halves(token)
                ready = [self._steps(half, side)[-2][1] for half in halves if len(half) > 1]
                joined = max([self.ranks[token], *ready])
                steps = [*self._steps(halves[side], side)[:-1], (halves[side], joined), (token, inf)]
            self._growth[key] = steps
        return self._growth[key]

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens next to each other are never joined across their border."""
        ends, begins = self._steps(left, 1), self._steps(right, 0)
        i = j = 0
        while True:
            (end, end_joined), (begin, begin_joined) = ends[i], begins[j]
            across = self.ranks.get(end + begin, inf)
            if across < end_joined and across <= begin_joined:
                return False
            if end_joined == begin_joined == inf:
                return True
            if end_joined <= begin_joined:
                i += 1
            else:
                j += 1


class PrefixTokens:
    """The rank of the last token of every prefix of some bytes; ``tokens`` reads off the encoding."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self._beginnings = [vocabulary.beginning(b"")]
        self.append(data)

    def _fill(self, end: int) -> None:
        """Add the entries that the table lacks for the bytes up to ``end``."""
        last, beginnings = self.last, self._beginnings
        beginning = beginnings[-1]
        for at, byte in enumerate(self.data[len(last) : end], len(last)):
            beginning, endings = beginning[byte]
            beginnings.append(beginning)
            for length, rank, before in endings:
                if length > at or before[last[at - length]]:
                    last.append(rank)
                    break

    def append(self, more: bytes) -> None:
        """Add bytes at the end; earlier entries stay as they are."""
        self.data += more
        self._fill(len(self.data))

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in the place of some bytes and return how many entries were made anew.

        An entry depends only on the bytes and entries one token length before it, so
        once that many entries behind the edit are as they were, all others are too.
        """
        old, reach = self.last[end:], self.vocabulary.reach
        old_beginnings = self._beginnings[end + 1 :]
        del self.last[start:], self._beginnings[start + 1 :]
        self.data = self.data[:start] + new + self.data[end:]
        behind = start + len(new)
        self._fill(behind)
        while (at := len(self.last)) < len(self.data):
            self._fill(at + reach)
            if self.last[at:] == old[at - behind : at - behind + reach]:
                break
        made = len(self.last)
        self.last += old[made - behind :]
        self._beginnings += old_beginnings[made - behind :]
        return made - start

    def change_to(self, data: bytes) -> None:
        """Encode other bytes, starting from what they have in common with the present ones."""
        same, most = 0, min(len(data), len(self.data))
        while same < most and data[same] == self.data[same]:
            same += 1
        del self.last[same:], self._beginnings[same + 1 :]
        self.data = data
        self._fill(len(data))

    def tokens(self) -> list[int]:
        found, end, tokens = [], len(self.last), self.vocabulary.tokens
        while end:
            found.append(self.last[end - 1])
            end -= len(tokens[found[-1]])
        return found[::-1]


class TextEncoder:
    """Token ids of whole texts, four bytes each; remembers those of the words and pieces it met.

    New pieces are encoded in order, each continuing from the one before.
    """

    def __init__(self, ranks: dict[bytes, int], pieces: str):
        self.vocabulary, self.split = Vocabulary(ranks), regex.compile(pieces)
        self.by_word: dict[str, bytes] = {}
        self.by_piece: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        for known in (self.by_word, self.by_piece):
            if len(known) > REMEMBERED:
                known.clear()
        # Most words are a piece of their own; only the others are put together from several.
        split, several, pieces = self.split.findall, {}, set()
        for word in words - self.by_word.keys():
            parts = split(word)
            if len(parts) > 1:
                several[word] = parts
                pieces.update(parts)
            else:
                pieces.add(word)
        table = PrefixTokens(self.vocabulary)
        for piece in sorted(pieces - self.by_piece.keys()):
            table.change_to(piece.encode())
            self.by_piece[piece] = array("i", table.tokens()).tobytes()
        by_piece = self.by_piece.__getitem__
        self.by_word.update((word, by_piece(word)) for word in words - self.by_word.keys() - several.keys())
        self.by_word.update((word, b"".join(map(by_piece, parts))) for word, parts in several.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of some texts; a single one is taken in sections, to hold fewer words at once."""
        if len(texts) == 1:
            return [b"".join(self._encode([part])[0] for part in _sections(texts[0]))]
        return self._encode(texts)

    def _encode(self, texts: list[str]) -> list[bytes]:
        words = [WORD.findall(text) for text in texts]
        self._learn(set(chain.from_iterable(words)))
        return [b"".join(map(self.by_word.__getitem__, found)) for found in words]


def _sections(text: str) -> Iterator[str]:
    """Cut a text after the words that reach over each multiple of a section's length."""
    at = 0
    while at < len(text):
        last = WORD.search(text, at + SECTION - 1)
        end = last.end() if last else len(text)
        yield text[at:end]
        at = end


def encode(docs: DataFrame, ranks: dict[bytes, int], pieces: str = PIECES) -> DataFrame:
    """Rows (doc_id, ids), one per input row; null and empty texts have no ids.

    ``ranks`` must hold every single byte, and no match of ``pieces`` may have white
    space after other characters.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(ranks, pieces)
        for batch in batches:
            for block in ta.blocks(batch["text"]):
                rows = batch.slice(block.first, len(block))
                ids = encoder.encode([text or "" for text in rows["text"].to_pylist()])
                ends = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_pydict({"doc_id": rows["doc_id"], "ids": lists})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Rows (doc_id, ids, bytes): the bytes that each row's ids stand for; null ids stand for none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_rank = {rank: token for token, rank in ranks.items()}
        tokens = pa.array([by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary())
        for batch in batches:
            ids = batch["ids"]
            texts = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.values)), b"")
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "ids": ids, "bytes": texts})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, bytes binary")


def document_tokens(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Length and digest of every document's token ids, and a digest of the bytes decoded from them.

    ``ranks_file`` is a rank file that the driver can read; by default the one in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    ranks = read_ranks(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return decode(encode(documents(spark, tables_dir), ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
