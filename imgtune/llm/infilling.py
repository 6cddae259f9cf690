"""Rearranging documents for fill-in-the-middle training.

A text is cut after a random number of units into prefix, middle and suffix, and
written with a marker before each part, so that a model learns to fill in the
middle. Units are characters (code points) or words.

Finding the cuts takes no pass over a text's units. A rolling hash cuts the text
into chunks where its content says so, so documents that share a passage share
its chunks. What a chunk adds is summed up once and remembered under the chunk's
own bytes: how many units start in it, and whether a word reaches over its edges.
Adding these up gives the text's length in units and the chunk that holds a cut,
and only that chunk is searched.

Random choices depend on the seed and doc_id alone, so reruns agree.

Defined results: a null text counts as empty, and empty texts stay plain. Rows
without an id are cut as if their id were empty. Rows that share an id are cut by
the same numbers, each by its own length. Texts that hold a marker stay plain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from imgtune.llm.tables import map_texts, read_text_table
from imgtune.llm.words import IS_SPACE

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKERS = tuple(m.encode() for m in (PREFIX, SUFFIX, MIDDLE))
#: Chunks end where the hash of the last 16 bytes has these bits unset: every 512 bytes on average.
_CHUNK_MASK = np.uint32(511 << 16)
LEAST_CHUNK, MOST_CHUNK = 64, 8192
#: Bytes of chunks that a task remembers; when full, it starts anew.
REMEMBERED_BYTES = 32 << 20
_GEAR = np.random.default_rng(20240301).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_ends(data: np.ndarray) -> Iterator[int]:
    """Ends of the content-defined chunks of some bytes."""
    rolled = _GEAR[data]
    for shift in (1, 2, 4, 8):
        rolled[shift:] = rolled[shift:] + (rolled[:-shift] << np.uint32(shift))
    last = 0
    for end in (np.flatnonzero((rolled & _CHUNK_MASK) == 0) + 1).tolist() + [len(data)]:
        while end - last > MOST_CHUNK:
            last += MOST_CHUNK
            yield last
        if end - last >= LEAST_CHUNK or end == len(data) > last:
            last = end
            yield end


class UnitCounter:
    """Counts and finds units in texts by the summaries of their chunks."""

    def __init__(self, unit: str) -> None:
        if unit not in ("character", "word"):
            raise ValueError(f"unit must be 'character' or 'word', not {unit!r}")
        self.words = unit == "word"
        self.known: dict[bytes, tuple[int, bool, bool]] = {}
        self.held = 0

    def starts(self, chunk: bytes) -> np.ndarray:
        """Whether a unit starts at each byte, as if white space came before the chunk."""
        data = np.frombuffer(chunk, np.uint8)
        if not self.words:
            return (data & 0xC0) != 0x80
        inside = ~IS_SPACE[data]
        inside[1:] &= IS_SPACE[data[:-1]]
        return inside

    def summary(self, chunk: bytes) -> tuple[int, bool, bool]:
        """(units that start, whether its first byte and its last byte lie in a word)."""
        found = self.known.get(chunk)
        if found is None:
            found = (int(self.starts(chunk).sum()), self.words and not IS_SPACE[chunk[0]],
                     self.words and not IS_SPACE[chunk[-1]])
            self.held += len(chunk)
            if self.held > REMEMBERED_BYTES:
                self.known, self.held = {}, len(chunk)
            self.known[chunk] = found
        return found

    def measure(self, text: bytes, ends: list[int]) -> list[int]:
        """Units that start before each chunk, and in the whole text at last."""
        before, open_word, start = [0], False, 0
        for end in ends:
            n, first, last = self.summary(text[start:end])
            before.append(before[-1] + n - (open_word and first))
            open_word, start = last, end
        return before

    def cut(self, text: bytes, ends: list[int], before: list[int], units: int) -> int:
        """The byte where unit number ``units`` + 1 starts; the text's end if there is none."""
        if units == 0 or units >= before[-1]:
            return len(text) if units else 0
        chunk = int(np.searchsorted(before, units, side="right")) - 1
        start = ends[chunk - 1] if chunk else 0
        begins = np.flatnonzero(self.starts(text[start:ends[chunk]]))
        goes_on = self.words and start > 0 and not (IS_SPACE[text[start - 1]] or IS_SPACE[text[start]])
        return start + int(begins[units - before[chunk] + goes_on])


def _draw(seed: int, place: int) -> Column:
    """An unsigned 32-bit number that seed and doc_id decide."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return F.conv(F.substring(F.sha2(name, 256), 8 * place + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, unit: str = "character", plain_percent: int = 10, suffix_first_percent: int = 20,
                   seed: int = 1) -> DataFrame:
    """doc_id, n, form, n_prefix, n_middle (in units) and output for every row of ``docs`` (doc_id, text).

    ``form`` is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or
    plain, which leaves the text as it is. Of the others, ``suffix_first_percent``
    are spm.
    """
    drawn = docs.select(
        "doc_id", "text", _draw(seed, 0).alias("first"), _draw(seed, 1).alias("second"),
        (_draw(seed, 2) % 100 >= 100 - plain_percent).alias("plain"),
        F.when(_draw(seed, 3) % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"))
    counters: list[UnitCounter] = []

    def arrange(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
        if not counters:
            counters.append(UnitCounter(unit))
        counter, found = counters[0], []
        for text, first, second, plain, form in zip(
                texts.cast(pa.large_binary()).to_pylist(), *(rows.column(c).to_pylist() for c in ("first", "second", "plain", "form"))):
            ends = list(chunk_ends(np.frombuffer(text, np.uint8))) if text else []
            before = counter.measure(text, ends)
            n = before[-1]
            if plain or not text or any(m in text for m in _MARKERS):
                found.append((n, "plain", None, None, text))
                continue
            low, high = sorted((first % (n + 1), second % (n + 1)))
            a, b = (counter.cut(text, ends, before, k) for k in (low, high))
            parts = [_MARKERS[0] + text[:a], _MARKERS[1] + text[b:]]
            found.append((n, form, low, high - low, b"".join([*(parts if form == "psm" else parts[::-1]), _MARKERS[2], text[a:b]])))
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        n, forms, prefix, middle, output = (pa.array(c, k) for c, k in zip(zip(*found), kinds))
        return pa.RecordBatch.from_arrays([rows.column("doc_id"), n, forms, prefix, middle, output.cast(pa.string())],
                                          names=["doc_id", "n", "form", "n_prefix", "n_middle", "output"])

    id_type = drawn.schema["doc_id"].dataType.simpleString()
    return map_texts(drawn, arrange, f"doc_id {id_type}, n long, form string, n_prefix long, n_middle long, output string")


def restored_text(output: Column, form: Column) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    parts = F.split(output, "<[PSM]>", -1)
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))


def infilling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Form and lengths of every rearranged document, with digests of the output and of the text restored from it."""
    arranged = fill_in_middle(read_text_table(spark, folder, "documents").withColumn("doc_id", F.col("doc_id").cast("long")))
    restored = restored_text(F.col("output"), F.col("form"))
    return arranged.select("doc_id", "n", "form", F.col("n_prefix").alias("prefix_chars"), F.col("n_middle").alias("middle_chars"),
                           F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                           F.sha2(restored.cast("binary"), 256).alias("restored_sha256"))
