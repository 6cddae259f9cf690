"""Removing passages that an earlier document holds too, found by recompression.

Recompression names ever longer pieces of a text. In the first round, runs of one
word become one symbol. In each later one, symbols are split by a hash into left
and right ones, and wherever a left one stands before a right one, the two become
one symbol. A name is a hash of what it stands for, so all tasks agree on it
without asking each other, and equal passages get equal symbols except near
their edges. How far the edges reach can be told from the passage alone.

1. Every window of ``min_words`` words takes as its anchor the longest symbol that
   any copy of the window must hold too.
2. Spark finds the anchors that several documents hold. Whole copies of an earlier
   document are set aside before, as they hold nothing new.
3. Only windows at shared anchors are compared with each other, over all of their
   words. Each that an earlier document holds too is cut out.

Words are compared as they are; white space between them doesn't count.

Defined results: null and empty texts have no words. Rows without an id stay
whole, and nothing is cut for their sake. Rows that share an id count as one
document with several texts, none of which is cut for the sake of another.
"""

from __future__ import annotations

import hashlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imgtune.llm.tables import map_texts, read_text_table
from imgtune.llm.words import Words, mixed, run_hashes, split_words
from imgtune.session import stored

MIN_WORDS = 50
#: Symbols grow by a third per round, so these reach over the longest windows allowed.
ROUNDS = 24
_ROUND = np.arange(ROUNDS, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019)
_RUN, _CHECK = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)


def anchors(words: Words, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, anchor's name, anchor's first word) of every window of ``min_words`` inside one text.

    ``low`` and ``high`` bound the symbols of a window that no word outside of it
    can change. A round takes from them the symbols that might be joined with
    one outside, whether they are in this text or not.
    """
    name, text, start = words.hash, words.text, np.arange(len(words.hash))
    window = np.flatnonzero(text[:max(0, len(text) - min_words + 1)] == text[min_words - 1:])
    low, high, active = window, window + min_words, np.arange(len(window))
    best, best_at, longest = name[window], window.copy(), np.ones(len(window), dtype=np.int64)
    for round_ in range(ROUNDS):
        if not len(active):
            break
        same_text = text[1:] == text[:-1]
        joined = np.zeros(len(name) + 1, dtype=bool)
        if round_ == 0:
            joined[1:-1] = same_text & (name[1:] == name[:-1])
        else:
            left = (mixed(name + _ROUND[round_]) & np.uint64(1)).astype(bool)
            joined[1:-1] = same_text & left[:-1] & ~left[1:]
        first = np.flatnonzero(~joined[:-1])
        number = np.append(np.cumsum(~joined[:-1]) - 1, len(first))
        if round_ == 0:
            low, high = number[low] + 1, number[high - 1]
            length = np.diff(np.append(first, len(name))).astype(np.uint64)
            name = np.where(length > 1, mixed(name[first] + length * _RUN), name[first])
        else:
            low, high = number[low + ~left[low]], number[high - left[high - 1]]
            pair = np.flatnonzero(joined[first + 1])
            joint = mixed(name[first[pair]] * np.uint64(3) + mixed(name[first[pair] + 1]))
            name = name[first]
            name[pair] = joint
        start, text = start[first], text[first]
        certain = low < high
        low, high, active = low[certain], high[certain], active[certain]
        length = np.diff(np.append(start, len(words.hash)))
        for symbol in (low, high - 1):
            longer = np.flatnonzero(length[symbol] > longest[active])
            at, symbol = active[longer], symbol[longer]
            best[at], best_at[at], longest[at] = name[symbol], start[symbol], length[symbol]
    return window, best, best_at


def parse(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id, n_words, a digest of the words joined by spaces, and for each anchor its name and first and last window."""

    def find(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
        words = split_words(texts, fold=False)
        window, name, at = anchors(words, min_words)
        new = np.flatnonzero(np.concatenate([[True], (name[1:] != name[:-1]) | (at[1:] != at[:-1])])[:len(window)])
        text = words.text[window[new]]
        ends = np.append(new[1:], len(window))[:len(new)] - 1
        bounds = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32))
        first = words.first()[text]
        columns = [name[new].view(np.int64), (window[new] - first).astype(np.int32), (window[ends] - first).astype(np.int32)]
        digests = [hashlib.sha256(b" ".join(t.split())).hexdigest() for t in texts.cast(pa.large_binary()).to_pylist()]
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(words.counts()), pa.array(digests),
             *(pa.ListArray.from_arrays(bounds, pa.array(c)) for c in columns)],
            names=["doc_id", "n_words", "digest", "names", "firsts", "lasts"])

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), find,
                     "doc_id long, n_words long, digest string, names array<long>, firsts array<int>, lasts array<int>")


def shared_places(parsed: DataFrame) -> DataFrame:
    """doc_id, places: for each document the windows (first, last) whose anchor another document holds too."""
    held = parsed.select("doc_id", F.inline(F.arrays_zip("names", "firsts", "lasts")))
    shared = stored(held.groupBy("names").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                    .where("low < high").select("names"), "shared-anchors")
    return held.join(shared, "names").groupBy("doc_id").agg(F.collect_list(F.struct("firsts", "lasts")).alias("places"))


def _window_hashes(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(96 bits of hash in two parts, first word) of every window."""
    hashes, at = run_hashes(words, min_words)
    check, _ = run_hashes(replace(words, hash=mixed(words.hash ^ _CHECK)), min_words)
    return hashes.view(np.int64), (check >> np.uint64(32)).astype(np.uint32).view(np.int32), at


def _windows(held: DataFrame, min_words: int) -> DataFrame:
    """doc_id, hash, check of the distinct windows at ``places``."""

    def find(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
        words = split_words(texts, fold=False)
        hashes, check, at = _window_hashes(words, min_words)
        edge = np.zeros(len(words.hash) + 1, dtype=np.int64)
        lists = rows.column("places")
        which = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())
        places, begin, end = lists.flatten(), words.first()[which], words.first()[which + 1]
        np.add.at(edge, np.minimum(begin + places.field("firsts").to_numpy(), end), 1)
        np.add.at(edge, np.minimum(begin + places.field("lasts").to_numpy() + 1, end), -1)
        chosen = np.flatnonzero(np.cumsum(edge)[at] > 0)
        _, distinct = np.unique(mixed(hashes[chosen].view(np.uint64) + words.text[at[chosen]].astype(np.uint64) * _RUN), return_index=True)
        chosen = chosen[distinct]
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id").take(pa.array(words.text[at[chosen]])), pa.array(hashes[chosen]), pa.array(check[chosen])],
            names=["doc_id", "hash", "check"])

    return map_texts(held, find, "doc_id long, hash long, check int")


def _cut(held: DataFrame, min_words: int) -> DataFrame:
    """doc_id, digest, text and n_removed of texts without the windows in ``repeats``."""

    def cut(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
        words = split_words(texts, fold=False)
        hashes, at = run_hashes(words, min_words)
        bounds, first, found = np.searchsorted(at, words.first()), words.first(), []
        for i, (text, repeats) in enumerate(zip(texts.cast(pa.large_binary()).to_pylist(), rows.column("repeats"))):
            own, n = slice(bounds[i], bounds[i + 1]), first[i + 1] - first[i]
            hit = at[own][np.isin(hashes[own].view(np.int64), repeats.values.to_numpy())] - first[i]
            edge = np.zeros(n + 1, dtype=np.int64)
            np.add.at(edge, hit, 1)
            np.add.at(edge, hit + min_words, -1)
            kept, pieces = np.cumsum(edge)[:n] == 0, text.split()
            left = b" ".join([pieces[k] for k in np.flatnonzero(kept)])
            found.append((hashlib.sha256(b" ".join(pieces)).hexdigest(), left, int(n - kept.sum())))
        digest, left, removed = zip(*found)
        return pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(digest), pa.array(left, pa.binary()).cast(pa.string()),
                                           pa.array(removed, pa.int64())], names=["doc_id", "digest", "text", "n_removed"])

    return map_texts(held, cut, "doc_id long, digest string, text string, n_removed long")


def shortened_texts(docs: DataFrame, parsed: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id, digest, text and n_removed for documents that lose words; ``parsed`` is a stored result of ``parse``."""
    named = parsed.where(F.col("doc_id").isNotNull() & (F.col("n_words") >= min_words))
    earliest = named.groupBy("digest").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")).where("earliest < latest")
    copies = stored(named.select("doc_id", "digest").join(earliest, "digest").where("doc_id > earliest")
                    .select("doc_id", "digest").distinct(), "whole-copies")
    # Only ids, so that Spark can broadcast more of them. Where an id has other texts too, these must still be searched.
    single = named.select("doc_id", "digest").join(copies.select("doc_id").distinct(), "doc_id", "left_semi").groupBy("doc_id").agg(
        F.min("digest").alias("low"), F.max("digest").alias("high")).where("low = high")
    copied = stored(single.select("doc_id"), "copied-ids")
    places = stored(shared_places(named.join(copied, "doc_id", "left_anti")), "shared-places")
    held = stored(docs.select(F.col("doc_id").cast("long"), "text").join(places, "doc_id"), "held-texts")
    windows = _windows(held, min_words)
    # Stored, so that Spark can split the many rows of a common window when it joins them.
    earlier = stored(windows.groupBy("hash", "check").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                     .where("low < high").drop("high"), "earlier-windows")
    repeats = (windows.join(earlier, ["hash", "check"]).where("doc_id > low")
               .groupBy("doc_id").agg(F.collect_set("hash").alias("repeats")))
    cut = _cut(held.drop("places").join(repeats, "doc_id"), min_words).where("n_removed > 0")
    gone = copies.join(named.select("doc_id", "digest", "n_words"), ["doc_id", "digest"]).select(
        "doc_id", "digest", F.lit("").alias("text"), F.col("n_words").alias("n_removed"))
    return stored(cut.join(copies, ["doc_id", "digest"], "left_anti").unionByName(gone).dropDuplicates(["doc_id", "digest"]), "shortened")


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the words that earlier documents hold in passages of ``min_words`` or more.

    All columns and rows stay. Texts that lose words have one space between the others.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    short = shortened_texts(texts, stored(parse(texts, min_words), "parsed"), min_words)
    words = F.trim(F.regexp_replace(F.coalesce("row.text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    joined = rows.join(short.select("doc_id", "digest", F.col("text").alias("left")),
                       (F.col("row.doc_id") == F.col("doc_id")) & (F.sha2(words.cast("binary"), 256) == F.col("digest")), "left")
    return joined.select(*[F.coalesce("left", "row.text").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to earlier ones, with a digest of the words that stay."""
    docs = read_text_table(spark, folder, "documents")
    parsed = stored(parse(docs), "parsed")
    short = shortened_texts(docs, parsed).select("doc_id", "digest", "n_removed", F.sha2("text", 256).alias("left"))
    return parsed.select("doc_id", "n_words", "digest").join(short, ["doc_id", "digest"], "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("left", "digest").alias("kept_sha256"))
