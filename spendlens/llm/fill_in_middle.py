"""Turn documents into fill-in-the-middle examples.

A text is cut into prefix, middle and suffix, and the parts are written in another
order, so that a model learns to fill a gap.  Cuts are given in code points, while
the texts lie in memory as UTF-8.  Instead of decoding them, eight bytes at a time
are read as one number: a few operations mark the bytes that end a code point, a
bit count gives the code points of each number, and a search in the running total
finds the number that holds a cut.  Only that number is then looked into.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import text_arrays as ta
from spendlens.llm.tables import documents, map_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_EACH_BYTE = np.uint64(0x0101010101010101)
_SIX, _SEVEN, _EIGHT, _TOP = (np.uint64(n) for n in (6, 7, 8, 56))


class CodePoints:
    """Where the code points of a stretch of UTF-8 end."""

    def __init__(self, data: np.ndarray):
        padded = np.zeros((len(data) // 8 + 2) * 8, np.uint8)
        padded[: len(data)] = data
        eight = padded.view("<u8")
        inside = (eight >> _SEVEN) & ~(eight >> _SIX) & _EACH_BYTE
        starts = inside ^ _EACH_BYTE
        # A code point ends where the next byte starts another one.
        self.ends = (starts[:-1] >> _EIGHT) | (starts[1:] << _TOP)
        self.total = np.concatenate([[0], np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)])

    def before(self, offset: np.ndarray) -> np.ndarray:
        """How many code points end before each byte offset."""
        word, byte = offset >> 3, (offset & 7).astype(np.uint64)
        below = (np.uint64(1) << (byte * _EIGHT)) - np.uint64(1)
        return self.total[word] + np.bitwise_count(self.ends[word] & below)

    def offset_after(self, count: np.ndarray) -> np.ndarray:
        """The byte offset after the first ``count`` code points."""
        word = np.maximum(np.searchsorted(self.total, count) - 1, 0)
        left, marks = count - self.total[word], self.ends[word]
        within = np.zeros(len(count), np.int64)
        for byte in range(8):
            within += left > 0
            left = left - ((marks >> np.uint64(8 * byte)) & np.uint64(1)).astype(np.int64)
        return word * 8 + within


def _draw(seed: int, number: int) -> Column:
    """The ``number``-th 32-bit draw of a document, the same on every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20
) -> DataFrame:
    """Rows (doc_id, n, form, prefix_chars, middle_chars, output), one per input row.

    Both cuts are drawn evenly over all places between code points.  ``form`` is
    ``psm`` (prefix, suffix, middle) or ``spm`` (suffix, prefix, middle), each part
    after its marker, or ``plain``: the unchanged text with null lengths.  A text is
    left plain in ``plain_percent`` of all cases, if it is empty or null (taken as
    empty), and if it holds a marker itself, so that every output can be put back.
    Draws depend on ``seed`` and ``doc_id`` alone: rows that share a number, or have
    none, share their draws.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (_draw(seed, 2) % 100 >= 100 - plain_percent)
    form = (
        F.when(plain, PLAIN)
        .when(_draw(seed, 3) % 100 < suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    drawn = docs.select(
        F.col("doc_id").cast("long"),
        text.alias("text"),
        form.alias("form"),
        _draw(seed, 0).alias("one"),
        _draw(seed, 1).alias("other"),
    )
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def cut(batch: pa.RecordBatch) -> Iterator[dict]:
        for block in ta.blocks(batch["text"]):
            rows = batch.slice(block.first, len(block))
            points = CodePoints(block.data)
            before = points.before(block.offsets)
            n = np.diff(before)
            cuts = np.sort([rows["one"].to_numpy() % (n + 1), rows["other"].to_numpy() % (n + 1)], axis=0)
            first, second = (points.offset_after(before[:-1] + c) for c in cuts)
            data, forms = block.data.tobytes(), rows["form"].to_pylist()
            output = []
            for form, a, b, c, d in zip(forms, block.offsets, first, second, block.offsets[1:]):
                prefix, middle, suffix = data[a:b], data[b:c], data[c:d]
                if form == PLAIN:
                    output.append(data[a:d])
                elif form == PREFIX_FIRST:
                    output.append(b"".join([marks[0], prefix, marks[1], suffix, marks[2], middle]))
                else:
                    output.append(b"".join([marks[1], suffix, marks[0], prefix, marks[2], middle]))
            is_plain = np.array(forms, dtype=object) == PLAIN
            yield {
                "doc_id": rows["doc_id"],
                "n": n,
                "form": rows["form"],
                "prefix_chars": pa.array(cuts[0], mask=is_plain),
                "middle_chars": pa.array(cuts[1] - cuts[0], mask=is_plain),
                "output": pa.array(output, pa.binary()).view(pa.string()),
            }

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return map_batches(drawn, cut, schema)


def restored_text(form: Column, output: Column) -> Column:
    """The original text, put back together from an example."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    return (
        F.when(form == PLAIN, output)
        .when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
    )


def document_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's example and of the text restored from it."""
    made = fill_in_middle(documents(spark, tables_dir))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("form"), F.col("output")), 256).alias("restored_sha256"),
    )
