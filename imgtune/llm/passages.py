"""Passages that repeat across or within documents, by a sparse suffix array.

Only suffixes that begin at minimisers are kept: the places whose hash is least
among their neighbours, which two copies of a passage choose alike. They are
sorted over the whole corpus, in one range partitioning, so copies come to lie
next to each other. Each suffix is compared with its neighbour only; a passage
with a million copies gives a million pairs. Where three or more suffixes begin
alike, one that shares less may lie between two copies, so whole windows of the
least length are sorted there too: equal ones always share a passage. The two texts of a pair are then
compared word by word, and the match is extended left and right as far as it
goes.

Words are compared without regard to white space and the case of A-Z.

Defined results: null and short texts have no passages. Rows without an id are
left out. Rows that share an id count as one document with several texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from imgtune.llm.tables import map_texts, read_text_table
from imgtune.llm.words import run_hashes, split_words, text_slices
from imgtune.session import ship_package, stored

MIN_WORDS = 50
#: Minimisers are chosen by runs of so many words, one at least among so many neighbours.
RUN, NEIGHBOURS = 5, 16


def minimisers(hashes: np.ndarray, at: np.ndarray, text: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Positions (in ``at``) whose hash is least in some window of ``neighbours`` runs of one text."""
    if len(hashes) < neighbours:
        return np.zeros(0, dtype=np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, neighbours)
    whole = np.flatnonzero(text[at[:len(windows)]] == text[at[neighbours - 1:]])
    return np.unique(whole + windows[whole].argmin(axis=1))


def sparse_suffixes(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """head, next, doc_id, place: the suffixes at minimisers, by hashes of their first words.

    ``head`` covers as many words as every copy of a passage of ``min_words``
    is sure to share from its first minimiser on, ``next`` the words after it.
    """
    head = min_words - NEIGHBOURS + 1

    def choose(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
        words = split_words(texts)
        runs, at = run_hashes(words, RUN)
        place = at[minimisers(runs, at, words.text)]
        heads, head_at = run_hashes(words, head)
        found = np.searchsorted(head_at, place)
        inside = (found < len(head_at)) & (head_at[np.minimum(found, len(head_at) - 1)] == place) if len(head_at) else \
            np.zeros(len(place), dtype=bool)
        place, found = place[inside], found[inside]
        after = np.zeros(len(words.hash) + head + 1, dtype=np.uint64)
        after[at] = runs
        following = after[place + head]
        text = words.text[place]
        return pa.RecordBatch.from_arrays(
            [pa.array(heads[found].view(np.int64)), pa.array(following.view(np.int64)),
             rows.column("doc_id").take(pa.array(text)), pa.array((place - words.first()[text]).astype(np.int32))],
            names=["head", "next", "doc_id", "place"])

    return map_texts(docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text"), choose,
                     "head long, next long, doc_id long, place int")


def crowded_windows(docs: DataFrame, suffixes: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Windows of ``min_words`` around suffixes whose head three or more hold, with the columns of ``suffixes``.

    A passage starts at most ``NEIGHBOURS`` - 1 words before its first minimiser,
    so one of the windows that start there lies inside it.
    """
    crowded = suffixes.groupBy("head").count().where("count > 2")
    places = suffixes.join(crowded, "head", "left_semi").groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(places, "doc_id")

    def choose(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
        words = split_words(texts)
        windows, at = run_hashes(words, min_words)
        near = np.zeros(len(words.hash) + 1, dtype=bool)
        first = words.first()
        for start, stop, held in zip(first, first[1:], rows.column("places").to_pylist()):
            begin = (start + np.array(held)[:, None] - np.arange(NEIGHBOURS)).ravel()
            near[begin[(begin >= start) & (begin < stop)]] = True
        chosen = near[at]
        text = words.text[at[chosen]]
        return pa.RecordBatch.from_arrays(
            [pa.array(windows[chosen].view(np.int64)), pa.array(np.zeros(len(text), dtype=np.int64)),
             rows.column("doc_id").take(pa.array(text)), pa.array((at[chosen] - first[text]).astype(np.int32))],
            names=["head", "next", "doc_id", "place"])

    return map_texts(texts, choose, "head long, next long, doc_id long, place int")


def neighbour_pairs(suffixes: DataFrame) -> DataFrame:
    """a, place_a, b, place_b: neighbours in the sorted suffix table that begin alike.

    Each task compares the rows of its range. The first and the last row of
    every range are compared in a second step, over two rows per task.
    """
    names = ["head", "next", "doc_id", "place"]
    ordered = suffixes.repartitionByRange(*names).sortWithinPartitions(*names)
    ship_package(suffixes.sparkSession)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            head, _, doc, place = (batch.column(n).to_numpy() for n in names)
            if last is None:
                yield edge(head[0], doc[0], place[0], 0)
            else:
                head, doc, place = (np.concatenate([[x], y]) for x, y in zip(last, (head, doc, place)))
            same = np.flatnonzero(head[1:] == head[:-1])
            yield rows(None, doc[same], place[same], doc[same + 1], place[same + 1], None)
            last = head[-1], doc[-1], place[-1]
        if last is not None:
            yield edge(*last, 1)

    def edge(head, doc, place, end) -> pa.RecordBatch:
        return rows(np.array([head]), np.array([doc]), np.array([place]), None, None, 2 * TaskContext.get().partitionId() + end)

    def rows(head, a, place_a, b, place_b, edge) -> pa.RecordBatch:
        n = len(a)
        values = [(head, pa.int64()), (a, pa.int64()), (place_a, pa.int32()), (b, pa.int64()), (place_b, pa.int32()),
                  (None if edge is None else np.array([edge]), pa.int64())]
        return pa.RecordBatch.from_arrays([pa.nulls(n, k) if v is None else pa.array(v, k) for v, k in values],
                                          names=["head", "a", "place_a", "b", "place_b", "edge"])

    found = stored(ordered.mapInArrow(compare, "head long, a long, place_a int, b long, place_b int, edge long"), "neighbours")
    by_edge = Window.partitionBy(F.lit(0)).orderBy("edge")
    edges = (found.where("edge is not null")
             .select("head", "a", "place_a", F.lead("a").over(by_edge).alias("b"), F.lead("place_a").over(by_edge).alias("place_b"),
                     F.lead("head").over(by_edge).alias("head_b"), "edge")
             .where("edge % 2 = 1 and head = head_b"))
    pairs = ["a", "place_a", "b", "place_b"]
    return found.where("edge is null").select(pairs).unionByName(edges.select(pairs))


def _matches(a: np.ndarray, b: np.ndarray, places: np.ndarray, shift: int, min_words: int) -> list[tuple[int, int]]:
    """Maximal runs [start, stop) of ``a`` equal to ``b`` shifted, around ``places``, of ``min_words`` or more."""
    low, high = max(0, shift), min(len(a), len(b) + shift)
    if high <= low:
        return []
    differ = np.flatnonzero(a[low:high] != b[low - shift:high - shift]) + low
    cuts = np.concatenate([[low - 1], differ, [high]])
    which = np.unique(np.searchsorted(cuts, places[(places >= low) & (places < high)], side="right"))
    return [(int(cuts[i - 1]) + 1, int(cuts[i])) for i in which if cuts[i] - cuts[i - 1] - 1 >= min_words]


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id, start_word, end_word, n_words and other_id for every repeated passage.

    Passages that overlap in a document are one row. ``other_id`` is the
    smallest id of a neighbouring document that has a part of it too.
    """
    suffixes = stored(sparse_suffixes(docs, min_words), "suffixes")
    pairs = stored(neighbour_pairs(suffixes).unionByName(neighbour_pairs(crowded_windows(docs, suffixes, min_words)))
                   .groupBy("a", "b", (F.col("place_a") - F.col("place_b")).alias("shift"))
                   .agg(F.sort_array(F.collect_set("place_a")).alias("places")), "pairs")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    both = (pairs.join(texts.withColumnsRenamed({"id": "a", "text": "text_a"}), "a")
            .join(texts.withColumnsRenamed({"id": "b", "text": "text_b"}), "b"))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, int, int, int]] = []
            for start, texts_a in text_slices(batch.column("text_a")):
                rows = batch.slice(start, len(texts_a))
                words_a, at = split_words(texts_a), start
                first_a = words_a.first()
                for begin, texts_b in text_slices(rows.column("text_b")):
                    words_b = split_words(texts_b)
                    first_b = words_b.first()
                    for j in range(len(texts_b)):
                        i = begin + j
                        a, b, shift = (rows.column(c)[i].as_py() for c in ("a", "b", "shift"))
                        places = np.array(rows.column("places")[i].as_py())
                        for low, high in _matches(words_a.hash[first_a[i]:first_a[i + 1]],
                                                  words_b.hash[first_b[j]:first_b[j + 1]], places, shift, min_words):
                            found += [(a, low, high, b), (b, low - shift, high - shift, a)]
            columns = zip(*found) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=["doc_id", "start_word", "end_word", "other_id"])

    spans = both.mapInArrow(extend, "doc_id long, start_word long, end_word long, other_id long")
    spans = spans.groupBy("doc_id", "start_word", "end_word").agg(F.min("other_id").alias("other_id"))
    earlier = Window.partitionBy("doc_id").orderBy("start_word", "end_word")
    reached = F.max("end_word").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    apart = spans.withColumn("new", F.coalesce((F.col("start_word") >= reached), F.lit(True)).cast("int"))
    merged = apart.withColumn("passage", F.sum("new").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return (merged.groupBy("doc_id", "passage")
            .agg(F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"), F.min("other_id").alias("other_id"))
            .select("doc_id", "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"), "other_id"))


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that occurs twice or more in the documents."""
    return repeated_passages(read_text_table(spark, folder, "documents"))
