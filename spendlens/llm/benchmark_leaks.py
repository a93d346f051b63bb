"""Find benchmark items that leaked into training documents.

The benchmark is an inverted index and every passage of every document is a query.
Items are ranked by BM25, scaled so that a passage holding a whole item scores 1.
All items above a threshold are retrieved by block-max WAND: the commonest words of a
passage, which together cannot lift any item far, open no posting lists; the maxima of
the other words in each block of items tell which blocks can hold a result; and only
items that can still reach the threshold are scored in full.  An item has leaked when
a passage that found it repeats both its question and its answer.

Words are runs of letters and digits, so an item is found whatever symbols touch it.
Where an item or one half of it has only symbols, those are looked up as they stand.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import text_arrays as ta
from spendlens.llm.tables import BENCHMARK, documents, map_batches, stage
from spendlens.sources.tables import read_table

#: Words in the longest piece of an item that is looked up as one; passages are
#: twice as long and start every ``PIECE`` words, so each piece lies inside one.
PIECE = 64
#: Benchmark text indexed in one pass over the documents, and what an item counts besides its text.
PASS_BYTES, ITEM_BYTES = 16 << 20, 100
#: Pieces whose highest gains are kept together, and scores held in memory at once.
BLOCK, CELLS = 16, 1 << 22
#: Words in a row that must agree to count as repeated.
RUN = 3
#: The usual constants of BM25.
K1, B = 1.2, 0.75

_ANSWER = re.compile(r"(?<=[.?!:\n])\s+(?=\S[^.?!\n]*[.?!]?\s*$)")


def question_and_answer(text: str) -> tuple[str, str]:
    """Split an item before its last sentence; a single sentence before its last quarter."""
    cut = _ANSWER.search(text)
    if cut:
        return text[: cut.start()], text[cut.end() :]
    words = text.split()
    keep = len(words) - max(1, len(words) // 4)
    return " ".join(words[:keep]), " ".join(words[keep:])


@cache
def _word_characters() -> np.ndarray:
    """Whether each code point is a letter, a mark or a digit."""
    return np.array([unicodedata.category(chr(c))[0] in "LMN" for c in range(0x110000)])


def _in_word(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to letters, marks or digits."""
    known = _word_characters()
    inside = np.append(known[:128], np.ones(128, dtype=bool))[data]
    first = np.flatnonzero(data >= 0xC0)
    size = 2 + (data[first] >= 0xE0) + (data[first] >= 0xF0)
    code = data[first].astype(np.int64) & (0x7F >> size)
    for k in range(1, 4):
        more = size > k
        code[more] = code[more] << 6 | data[first[more] + k] & 0x3F
    for k in range(4):
        inside[first[~known[code] & (size > k)] + k] = False
    return inside


def _hashed(block: ta.Block) -> tuple[np.ndarray, ta.Spans]:
    """Word hashes of all texts, ignoring the case of A-Z and all symbols."""
    data = ta.LOWER[block.data]
    found = ta.spans(block, _in_word(data))
    return ta.hashes(data, found), found


def _hashed_texts(texts: list[str]) -> tuple[np.ndarray, ta.Spans]:
    return _hashed(next(ta.blocks(pa.array(texts or [""], pa.large_string()), limit=1 << 62)))


@dataclass
class Lists:
    """Posting lists one after the other; word ``i`` owns ``at[i]`` to ``at[i + 1]``."""

    at: np.ndarray
    where: np.ndarray
    gain: np.ndarray

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The postings of some words: for each the place of its word in ``words``, and its own place."""
        many = self.at[words + 1] - self.at[words]
        owner = np.repeat(np.arange(len(words)), many)
        return owner, np.arange(len(owner)) - np.repeat(np.cumsum(many) - many - self.at[words], many)


@dataclass
class Index:
    """Words are numbered by the most that one can add to a score, from the least."""

    words: np.ndarray  # hashes in order
    number: np.ndarray  # of each word
    most: np.ndarray  # by number
    pieces: Lists
    blocks: Lists  # highest gain per block of pieces
    item: np.ndarray  # of each piece
    runs: np.ndarray  # per half, the question and then the answer of each item: its distinct word runs
    runs_at: np.ndarray
    symbols: dict[int, str]  # halves without words

    def overlap(self, half: int, runs: np.ndarray, text: str) -> float:
        """The share of a half that a document with these runs repeats."""
        own = self.runs[self.runs_at[half] : self.runs_at[half + 1]]
        return float(ta.is_in(own, runs).mean() if len(own) else self.symbols[half] in text)


def _ends(parts: list[np.ndarray]) -> np.ndarray:
    return np.cumsum([0, *map(len, parts)])


def _joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *parts])


def _runs(hashed: np.ndarray, sizes: range) -> np.ndarray:
    """The distinct runs of so many words in one text."""
    whole = ta.Spans(np.arange(len(hashed)), np.arange(len(hashed)), np.array([0, len(hashed)]))
    return np.unique(_joined([ta.windows(hashed, whole, size)[0] for size in sizes], np.uint64))


@dataclass
class Pieces:
    """The words of all pieces of some items, and how often each piece holds them."""

    item: np.ndarray
    length: np.ndarray
    piece: np.ndarray
    word: np.ndarray
    count: np.ndarray


def cut_into_pieces(texts: list[str]) -> Pieces:
    hashed, found = _hashed_texts(texts)
    pieces, item = [], []
    for k, (start, end) in enumerate(zip(found.owner[:-1], found.owner[1:])):
        many = -(-(end - start) // PIECE)
        pieces += np.array_split(hashed[start:end], many) if many else []
        item += [k] * many
    held = [np.unique(piece, return_counts=True) for piece in pieces]
    return Pieces(
        np.array(item, np.int64), np.array([len(p) for p in pieces], np.int64),
        np.repeat(np.arange(len(pieces)), [len(w) for w, _ in held]),
        _joined([w for w, _ in held], np.uint64), _joined([n for _, n in held], np.int64),
    )


@dataclass
class Rarity:
    """In how many pieces of the whole benchmark each word is, and how many and how long these are."""

    words: np.ndarray
    seen: np.ndarray
    pieces: int
    mean_length: float


def rarity(pieces: Pieces) -> Rarity:
    words, seen = np.unique(pieces.word, return_counts=True)
    return Rarity(words, seen, len(pieces.item), pieces.length.mean() if len(pieces.item) else 1.0)


def build_index(texts: list[str], known: Rarity | None = None) -> Index:
    held = cut_into_pieces(texts)
    known = known or rarity(held)
    seen = known.seen[np.searchsorted(known.words, held.word)]
    rare = np.log(1 + (known.pieces - seen + 0.5) / (seen + 0.5))
    full = held.count + K1 * (1 - B + B * held.length[held.piece] / known.mean_length)
    gain = rare * held.count * (K1 + 1) / full
    gain = (gain / np.bincount(held.piece, gain)[held.piece] if len(gain) else gain).astype(np.float32)

    words, which = np.unique(held.word, return_inverse=True)
    most = np.zeros(len(words), np.float32)
    np.maximum.at(most, which, gain)
    order = np.argsort(most, kind="stable")
    number = np.empty(len(words), np.int64)
    number[order] = np.arange(len(words))
    by_word = np.lexsort((held.piece, number[which]))
    word, piece, gain = number[which][by_word], held.piece[by_word].astype(np.int32), gain[by_word]
    first = np.flatnonzero(np.diff(word, prepend=-1) | np.diff(piece // BLOCK, prepend=-1))
    every = np.arange(len(words) + 1)
    blocks = Lists(
        np.searchsorted(word[first], every), piece[first] // BLOCK, np.maximum.reduceat(gain, first) if len(first) else gain)

    parts = [half for text in texts for half in question_and_answer(text)]
    hashed, found = _hashed_texts(parts)
    size = np.minimum(found.counts(), RUN)
    runs = [_runs(hashed[a:b], range(n, n + 1)) for a, b, n in zip(found.owner[:-1], found.owner[1:], size)]
    symbols = {k: part.strip() for k, part in enumerate(parts) if not size[k]}
    return Index(
        words, number, most[order], Lists(np.searchsorted(word, every), piece, gain), blocks, held.item,
        _joined(runs, np.uint64), _ends(runs), symbols,
    )


def search(index: Index, hashed: np.ndarray, found: ta.Spans, threshold: float) -> Iterator[tuple]:
    """Arrays (text, first word of the passage in the text, item, score): all results from ``threshold`` up."""
    texts = found.texts()
    many = found.counts() // PIECE + 1
    base = np.cumsum(many) - many
    at = np.flatnonzero(ta.is_in(hashed, index.words))
    step = (at - found.owner[texts[at]]) // PIECE
    passage, word = base[texts[at]] + step, index.number[np.searchsorted(index.words, hashed[at])]
    keys = np.concatenate([passage, (passage - 1)[step > 0]]) * len(index.words) + np.concatenate([word, word[step > 0]])
    passage, word = np.divmod(np.unique(keys), max(len(index.words), 1))

    # Within a passage, words now come in order of the most they can add.
    most = index.most[word]
    first = np.flatnonzero(np.diff(passage, prepend=-1))
    upto = np.cumsum(most)
    upto -= np.repeat((upto - most)[first], np.diff(np.append(first, len(passage))))
    opened = upto > threshold / 2
    closed = np.bincount(passage, np.where(opened, 0, most), minlength=many.sum())

    rows = max(1, CELLS // max(len(index.item), 1))
    for low in range(0, int(many.sum()), rows):
        own = slice(*np.searchsorted(passage, [low, low + rows]))
        queries, words = passage[own][opened[own]] - low, word[own][opened[own]]
        need = threshold - closed[low : low + rows] - 1e-9
        can = _reached(index.blocks, queries, words, len(need), -(-len(index.item) // BLOCK)) >= need[:, None]
        some = can.any(axis=1)[queries]
        sums = _reached(index.pieces, queries[some], words[some], len(need), len(index.item), can)
        query, piece = np.nonzero((sums >= need[:, None]) & (sums > 0))
        score = sums[query, piece] + _closed_gain(index, passage[own][~opened[own]] - low, word[own][~opened[own]], query, piece)
        good = score >= threshold - 1e-9
        query, text = query[good] + low, np.searchsorted(base, query[good] + low, side="right") - 1
        yield text, (query - base[text]) * PIECE, index.item[piece[good]], score[good]


def _reached(lists: Lists, query: np.ndarray, word: np.ndarray, n: int, width: int, can: np.ndarray | None = None) -> np.ndarray:
    """The gains of each query's words, summed by block or piece; ``can`` tells in which blocks pieces count."""
    owner, at = lists.of(word)
    row, where = query[owner], lists.where[at]
    if can is not None:
        inside = can[row, where // BLOCK]
        row, where, at = row[inside], where[inside], at[inside]
    return np.bincount(row * width + where, lists.gain[at], minlength=n * width).reshape(n, width)


def _closed_gain(index: Index, query: np.ndarray, word: np.ndarray, of: np.ndarray, piece: np.ndarray) -> np.ndarray:
    """What the words whose lists stayed closed add to some (query, piece) pairs."""
    start, end = np.searchsorted(query, of), np.searchsorted(query, of, side="right")
    pair = np.repeat(np.arange(len(of)), end - start)
    word = word[np.arange(len(pair)) - np.repeat(np.cumsum(end - start) - end, end - start)]
    wide = len(index.item) + 1
    postings = np.repeat(np.arange(len(index.words)), np.diff(index.pieces.at)) * wide + index.pieces.where
    key = word * wide + piece[pair]
    at = np.minimum(np.searchsorted(postings, key), max(len(postings) - 1, 0))
    hit = postings[at] == key if len(postings) else np.zeros(len(key), bool)
    return np.bincount(pair[hit], index.pieces.gain[at[hit]], minlength=len(of))


def _passes(benchmark: DataFrame, bit: int = 0) -> Iterator[DataFrame]:
    """Parts of the benchmark that count at most ``PASS_BYTES``; only a single larger item exceeds that."""
    size, items = benchmark.agg(F.sum(F.octet_length("text") + ITEM_BYTES), F.count("*")).first()
    if items > 1 and size > PASS_BYTES and bit < 64:
        for value in (0, 1):
            half = F.expr(f"shiftright(xxhash64(item_id, text), {bit}) & 1 = {value}")
            yield from _passes(benchmark.where(half), bit + 1)
    elif items or not bit:
        yield benchmark


def _rarity(benchmark: DataFrame) -> DataFrame:
    """Rows (word, seen, length): in how many pieces each word is; the row without a word counts all pieces."""

    def count(batch: pa.RecordBatch) -> Iterator[dict]:
        known = cut_into_pieces([text.as_py() for text in batch["text"]])
        words, seen = np.unique(known.word, return_counts=True)
        yield {"word": words.view(np.int64), "seen": seen, "length": np.zeros(len(words), np.int64)}
        yield {"word": pa.nulls(1, pa.int64()), "seen": [len(known.item)], "length": [int(known.length.sum())]}

    counts = map_batches(benchmark.select("text"), count, "word long, seen long, length long")
    return counts.groupBy("word").agg(F.sum("seen").alias("seen"), F.sum("length").alias("length"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, overlap: float = 0.7) -> DataFrame:
    """Rows (doc_id, item_id, score, question_overlap, answer_overlap): leaked items per document.

    An item has leaked when one retrieved passage, with as many words around it as the
    item needs if it is longer than a passage, repeats both halves: an overlap is the
    share of the question's or answer's runs of three words found there, and both must
    reach ``overlap`` and be above 0.  ``score`` is that of the best such passage.  Null and empty texts neither leak nor are leaked.
    A benchmark of more than ``PASS_BYTES`` is searched in several passes over the
    documents, one after the other, so that only one index is in memory.  How rare a
    word is always counts over the whole benchmark, so passes change no result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    benchmark = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    passes = list(_passes(benchmark))
    if len(passes) == 1:
        return _search_all(docs, benchmark, None, threshold, overlap)
    words = stage(_rarity(benchmark), "benchmark-words")
    return reduce(DataFrame.union, [stage(_search_all(docs, part, words, threshold, overlap), "leaks") for part in passes])


def _known_rarity(texts: list[str], words: DataFrame) -> Rarity:
    """The counts of the whole benchmark for the words of some items."""
    own = np.unique(cut_into_pieces(texts).word)
    asked = words.sparkSession.createDataFrame(pa.table({"own": own.view(np.int64)}))
    known = words.join(asked, F.col("word") == F.col("own")).select("word", "seen").toArrow()
    word, seen = known["word"].to_numpy().view(np.uint64), known["seen"].to_numpy()
    order = np.argsort(word)
    whole = words.where("word is null").first()
    return Rarity(word[order], seen[order], whole.seen, whole.length / max(whole.seen, 1))


def _search_all(docs: DataFrame, benchmark: DataFrame, words: DataFrame | None, threshold: float, overlap: float) -> DataFrame:
    rows = benchmark.orderBy("item_id", "text").toArrow()
    item_id, texts = rows["item_id"].to_pylist(), rows["text"].to_pylist()
    index = build_index(texts, _known_rarity(texts, words) if words is not None else None)
    pieces = np.bincount(index.item, minlength=len(texts))
    wordless = [(item_id[k], text.strip()) for k, text in enumerate(texts) if not pieces[k] and text.strip()]
    columns = ("doc_id", "item_id", "score", "question_overlap", "answer_overlap")

    def look_up(batch: pa.RecordBatch) -> Iterator[dict]:
        for item, symbols in wordless:
            doc_ids = batch["doc_id"].filter(pc.match_substring(batch["text"], symbols))
            if len(doc_ids):
                yield dict(zip(columns, (doc_ids, [item] * len(doc_ids), *[[1.0] * len(doc_ids)] * 3)))
        for block in ta.blocks(batch["text"]) if pieces.any() else ():
            hashed, found = _hashed(block)
            best: dict[tuple[int, int], list] = {}
            for results in search(index, hashed, found, threshold):
                for text, start, item, score in zip(*map(np.ndarray.tolist, results)):
                    best.setdefault((text, item), []).append((score, start))
            rows = []
            for (text, item), passages in best.items():
                own = hashed[found.owner[text] : found.owner[text + 1]]
                doc_id, whole_text = (batch[name][block.first + text].as_py() for name in ("doc_id", "text"))
                around = PIECE * int(pieces[item] - 1)
                for score, start in sorted(passages, reverse=True):
                    runs = _runs(own[max(start - around, 0) : start + 2 * PIECE + around], range(1, RUN + 1))
                    question, answer = (index.overlap(half, runs, whole_text) for half in (2 * item, 2 * item + 1))
                    if 0 < min(question, answer) >= overlap:
                        rows.append((doc_id, item_id[item], score, question, answer))
                        break
            if rows:
                yield dict(zip(columns, map(list, zip(*rows))))

    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    return map_batches(docs, look_up, schema)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a training document."""
    return find_leaks(documents(spark, tables_dir), read_table(spark, tables_dir, BENCHMARK))
