"""Find stretches of text that repeat themselves word by word, and keep one round of each.

A run has a period q: words q apart are equal, over at least two periods.  Short
periods are found directly, by comparing the words with themselves q words on.
Longer ones are found scale by scale, periods of 32 to 63 words, 64 to 127, and so on:

* Of all short word groups in a sliding window, the one with the smallest hash is
  marked.  Inside a run the windows repeat after one period, and so do the marks, so
  two equal marks at a fitting distance are the seed of a run.
* Groups that repeat within themselves are no use as marks: they would be everywhere
  in a run of a shorter period.  They never count as smallest; the ends of those
  shorter runs, known by then, are marks instead.  Where two shorter runs with one
  period touch, any distance may begin a run around the place where they meet.
* Seeds are extended both ways in steps of whole groups.  Only what reaches the
  length of a period is looked at word by word.

All texts of a block are searched together, and texts drop out at scales beyond
half their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm import text_arrays as ta
from spendlens.llm.tables import map_batches

MIN_WORDS = 12
#: Shorter periods are compared directly; the smallest scale begins here.
DIRECT = 32

#: How far a seed is followed each way, in groups of an eighth of the scale: over two periods.
STEPS = 40

_LAST = np.uint64(2**64 - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of two neighbouring stretches as one."""
    return ta.mix((left ^ (left >> _HALF)) * _ODD + right)


def _over(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest value of each window of ``width`` values, by its start."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _stretches(equal: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of true stretches of at least ``size`` values."""
    change = np.flatnonzero(np.diff(equal, prepend=False, append=False))
    start, end = change[::2], change[1::2]
    long = end - start >= size
    return start[long], end[long]


class _Texts:
    """The words of some texts in one array, with the place of each in the original array."""

    def __init__(self, words: np.ndarray, text: np.ndarray, place: np.ndarray):
        self.words, self.text, self.place = words, text, place

    def at_least(self, size: int) -> _Texts:
        """Only texts of ``size`` words or more."""
        cuts = np.flatnonzero(np.diff(self.text, prepend=-1, append=-1))
        keep = np.repeat(np.diff(cuts) >= size, np.diff(cuts))
        return self if keep.all() else _Texts(self.words[keep], self.text[keep], self.place[keep])

    def same(self, at: np.ndarray, lag: np.ndarray | int, size: int, groups: np.ndarray) -> np.ndarray:
        """Whether the groups at ``at`` and ``lag`` words on lie in one text and are equal."""
        last = len(groups) - 1
        fits = (at >= 0) & (at + lag <= last)
        a, b = np.clip(at, 0, last), np.clip(at + lag, 0, last)
        return fits & (groups[a] == groups[b]) & (self.text[a] == self.text[b + size - 1])


def _direct(texts: _Texts, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of one period: their starts and ends."""
    words, text = texts.words, texts.text
    equal = (words[:-period] == words[period:]) & (text[:-period] == text[period:])
    start, end = _stretches(equal, period)
    return start, end + period


def _marks(texts: _Texts, groups: np.ndarray, size: int, known: np.ndarray, scale: int) -> np.ndarray:
    """Places of the marks of one scale, given the known runs (start, end, period) in these texts."""
    inner = known[(known[:, 2] <= size // 2) & (known[:, 1] - known[:, 0] >= size)]
    change = np.zeros(len(groups) + 1, np.int64)
    np.add.at(change, inner[:, 0], 1)
    np.add.at(change, inner[:, 1] - size + 1, -1)
    value = np.where(np.cumsum(change[:-1]) > 0, _LAST, groups)
    width = scale - size + 1
    smallest = _over(value, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    highest = _over(np.concatenate([edge, smallest, edge]), width, np.maximum)
    ends = inner[inner[:, 1] - inner[:, 0] >= scale, 1] - size
    return np.unique(np.concatenate([np.flatnonzero((value == highest) & (value != _LAST)), ends]))


def _seeds(texts: _Texts, groups: np.ndarray, size: int, known: np.ndarray, scale: int) -> np.ndarray:
    """Pairs (place, lag) from which runs of this scale's periods are extended."""
    marks = _marks(texts, groups, size, known, scale)
    marks = marks[np.argsort(groups[marks], kind="stable")]
    found, ahead = [np.zeros((0, 2), np.int64)], 1
    left = np.arange(len(marks))
    while len(left := left[left + ahead < len(marks)]):
        a, b = marks[left], marks[left + ahead]
        near = (groups[a] == groups[b]) & (b - a < 2 * scale)
        left, a, b = left[near], a[near], b[near]
        far = b - a >= scale
        found.append(np.stack([a[far], (b - a)[far]], axis=1))
        ahead += 1
    inner = known[(known[:, 2] <= size // 2) & (known[:, 1] - known[:, 0] >= scale)]
    inner = inner[np.lexsort((inner[:, 0], inner[:, 2]))]
    meet = (inner[1:, 2] == inner[:-1, 2]) & (inner[1:, 0] <= inner[:-1, 1]) & (inner[1:, 0] > inner[:-1, 0])
    for first, second in zip(inner[:-1, 0][meet], inner[1:, 0][meet]):
        lag = np.arange(scale, 2 * scale)
        found.append(np.stack([np.maximum(second - lag, first), lag], axis=1))
    seeds = np.concatenate(found)
    return seeds[texts.same(seeds[:, 0], seeds[:, 1], size, groups)]


def _extended(texts: _Texts, groups: np.ndarray, size: int, seeds: np.ndarray) -> np.ndarray:
    """Stretches (lag, start, end) of equal words around the seeds, in whole groups; joined where they meet."""
    place, lag = seeds.T
    borders = []
    for step, first in ((-size, place - size), (size, place + size)):
        at, going = first.copy(), np.arange(len(place))
        for _ in range(STEPS):
            going = going[texts.same(at[going], lag[going], size, groups)]
            if not len(going):
                break
            at[going] += step
        borders.append(at)
    start, end = borders[0] + size, borders[1]
    near = end - start + 2 * size > lag
    order = np.lexsort((start[near], lag[near]))
    lag, start, end = lag[near][order], start[near][order], end[near][order]
    if not len(lag):
        return np.zeros((0, 3), np.int64)
    reach = np.maximum.accumulate(end + lag * len(texts.words)) - lag * len(texts.words)
    new = np.flatnonzero(np.diff(lag, prepend=-1) | (start > np.concatenate([[0], reach[:-1]])))
    return np.stack([lag[new], start[new], np.maximum.reduceat(end, new)], axis=1)


def _exact(texts: _Texts, size: int, lag: int, start: int, end: int) -> tuple[int, int]:
    """Move both borders of an equal stretch outwards, word by word, to where it stops."""
    words, text = texts.words, texts.text

    def equal(low: int, high: int) -> np.ndarray:
        low, high = max(low, 0), max(min(high, len(words) - lag), 0)
        later = slice(low + lag, high + lag)
        return (words[low:high] == words[later]) & (text[low:high] == text[later])

    while size:
        before = equal(start - size, start)[::-1]
        stop = len(before) if before.all() else int(np.argmin(before))
        start -= stop
        if stop < size:
            break
    while size:
        after = equal(end, end + size)
        stop = len(after) if after.all() else int(np.argmin(after))
        end += stop
        if stop < size:
            break
    return start, end


def find_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """All runs of at least ``MIN_WORDS`` words, as rows (start, end, smallest period) by start, then period.

    ``words`` holds a hash per word, ``text`` the ascending number of its text.
    Starts and ends are places in ``words``; no run reaches over the end of a text.
    """
    texts = _Texts(words, text, np.arange(len(words)))
    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(DIRECT, len(words))):
        start, end = _direct(texts, period)
        found.append(np.stack([start, end, np.full(len(start), period)], axis=1))
    runs = _smallest_periods(np.concatenate(found))

    scale, size, groups = DIRECT, 1, None
    while len((texts := texts.at_least(2 * scale)).words):
        size, groups = 1, texts.words
        while size < scale // 8:
            groups, size = _join(groups[:-size], groups[size:]), 2 * size
        known = runs[np.isin(runs[:, 0], texts.place)]
        known = np.stack([*np.searchsorted(texts.place, known[:, :2].T), known[:, 2]], axis=1)
        seeds = _seeds(texts, groups, size, known, scale)
        longer = []
        for lag, start, end in _extended(texts, groups, size, seeds).tolist():
            start, end = _exact(texts, size, lag, start, end)
            if end - start >= lag:
                longer.append((texts.place[start], texts.place[end + lag - 1] + 1, lag))
        if longer:
            runs = _smallest_periods(np.concatenate([runs, np.array(longer, np.int64)]))
        scale *= 2
    runs = runs[runs[:, 1] - runs[:, 0] >= MIN_WORDS]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """One row per stretch: a run of period q is also found with each multiple of q."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1) != 0, axis=1)]


def _kept_text(block: ta.Block, found: ta.Spans, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, with one space between them."""
    data = block.data.copy()
    texts = found.texts()[kept]
    start, end = found.start[kept], found.end[kept]
    later = start[np.diff(texts, prepend=-1) == 0] - 1
    data[later] = 0x20
    change = np.zeros(len(data) + 1, np.int64)
    change[start] += 1
    change[end] -= 1
    stays = np.cumsum(change[:-1]) > 0
    stays[later] = True
    offsets = np.concatenate([[0], np.cumsum(ta.per_text(stays, block))]).astype(np.int32)
    return pa.StringArray.from_buffers(len(block), pa.py_buffer(offsets), pa.py_buffer(data[stays]))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, runs, text), one per input row: where a text repeats itself, and the text without that.

    Words are runs of characters other than space and the controls tab to carriage
    return.  A run of at least 12 words and two periods is listed with its first word
    (from 0), its length and its smallest period, ordered by start, then period.
    ``text`` leaves out every word that a run holds after its first period, and has
    one space between words.  Texts that are null or have no words give no runs and
    an empty text; other columns are ignored.
    """

    def collapse(batch: pa.RecordBatch) -> Iterator[dict]:
        for block in ta.blocks(batch["text"]):
            found = ta.words(block)
            texts = found.texts()
            start, end, period = find_runs(ta.hashes(block.data, found), texts).T
            change = np.zeros(len(texts) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, end, -1)
            owner = np.searchsorted(start, found.owner).astype(np.int32)
            runs = pa.StructArray.from_arrays(
                [pa.array(x) for x in (start - found.owner[texts[start]], end - start, period)],
                names=["start", "length", "period"],
            )
            yield {
                "doc_id": batch["doc_id"].slice(block.first, len(block)),
                "runs": pa.ListArray.from_arrays(owner, runs),
                "text": _kept_text(block, found, np.cumsum(change[:-1]) == 0),
            }

    schema = f"doc_id long, runs {RUNS}, text string"
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), collapse, schema)


def longest_runs(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of the shortest period.
    ``exponent_milli`` is the number of periods in the run, in thousandths.
    """
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    ranked = F.transform("runs", lambda r: F.struct(r.length, (-r.start).alias("first"), (-r.period).alias("short")))
    return (
        collapse_runs(docs)
        .withColumn("longest", F.array_max(ranked))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("longest.first")).alias("start"),
            F.col("longest.length"),
            (-F.col("longest.short")).alias("period"),
            F.expr("1000 * longest.length div -longest.short").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("text", 256).alias("collapsed_sha256"),
        )
    )
