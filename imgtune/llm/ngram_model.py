"""Language-model scores from n-gram counts in a log-frequency Bloom filter.

The filter holds counts by their order of magnitude: an n-gram seen c times is
entered once for each level up to c's, and its count is read back by probing
level after level until one is missing. It needs 12 bits per level of an n-gram
and no n-gram itself.

The probability of a word w after h is (c(h, w) + m * p(w)) / (c(h) + m), where p
is the smoothed share of w in the corpus and m is MASS + CAUTION * c(h). Pair
counts are read as the least of their level and c(h) as the most, so
probabilities never sum to more than one but for the filter's rare false hits.

Counting covers every training document, and the filter holds every count: its
size follows from the corpus. It is made in segments by hash and never put together:
texts are scored in chunks, each chunk sends every distinct n-gram it holds to that
n-gram's segment, and gets its level back. So what is moved grows with the texts alone,
however large the filter is. Beside it goes a table
of exact counts with a fixed number of slots, each held by the most frequent word
that falls into it. What words are not found there are looked up with a join, so
base scores are exact.

Defined results: a null text counts as empty and has one token, its end.
Documents without an id are learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imgtune.llm.tables import held_out, read_text_table
from imgtune.llm.words import Words, mixed, split_words, text_slices
from imgtune.session import session_setting, ship_package, stored

#: The most bytes of filter that :meth:`SegmentedModel.part` is meant to load at once.
FILTER_BYTES = 64 << 20
#: Bits of filter for each entry, of which it sets four in one 64-bit word.
BITS_PER_ENTRY = 12
#: Slots of the table of exact counts.
SLOT_BITS = 20
#: Weight of a word's share in the corpus against its count after the word before, fixed and
#: per occurrence of that word.
MASS, CAUTION = 30.0, 3.0
#: Tokens counted in a task before they are handed on.
BATCH_TOKENS = 1_000_000
#: Bytes of text whose n-grams make a segment of the filter.
SEGMENT_BYTES = 12 << 20
#: Bytes of text that are scored together.
CHUNK_BYTES = 6 << 20
#: Makes Spark delete the shuffle files of a query as soon as it ends.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

START, END = np.uint64(0x5DEECE66D1234567), np.uint64(0x2545F4914F6CDD1D)
_LEVEL = 0xD6E8FEB86659FD93


def _levels() -> np.ndarray:
    """The least count of each level: 1, 2, 3, and from there half as much again."""
    least = [1]
    while least[-1] < 1 << 50:
        least.append(max(least[-1] + 1, least[-1] * 3 // 2))
    return np.array(least, dtype=np.int64)


LEVELS = _levels()


def token_pairs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(token, the one before it, hash of both, start of each text) with an end after each text."""
    first = words.first()
    starts = first + np.arange(len(first))
    tokens = np.empty(starts[-1], dtype=np.uint64)
    is_end = np.zeros(len(tokens), dtype=bool)
    is_end[starts[1:] - 1] = True
    tokens[is_end], tokens[~is_end] = END, words.hash
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[starts[:-1]] = START
    return tokens, before, mixed(before * np.uint64(3) + mixed(tokens)), starts


def _segment(hashes: np.ndarray, segments: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)


def _packed(values: np.ndarray) -> bytes:
    """Bytes of the same place side by side: sorted hashes and small counts compress better so."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpacked(data: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T.copy().view(dtype).ravel()


def _by_segment(hashes: np.ndarray, segments: int) -> tuple[np.ndarray, list[slice]]:
    """The segments of sorted hashes, and where each one's lie."""
    present, cuts = np.unique(_segment(hashes, segments), return_index=True)
    return present.astype(np.int32), [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(hashes)])]


def _entry(hashes: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, the four bits) of the entries of one level."""
    x = mixed(hashes + np.uint64((level + 1) * _LEVEL % (1 << 64)))
    bits = np.uint64(1) << (x & np.uint64(63))
    for shift in (6, 12, 18):
        bits |= np.uint64(1) << ((x >> np.uint64(shift)) & np.uint64(63))
    return x >> np.uint64(24), bits


def build_filter(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One segment of the filter, with room for every level of every n-gram."""
    levels = np.searchsorted(LEVELS, counts, side="right")
    filled = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 1, dtype=np.uint64)
    for level in range(levels.max()):
        place, bits = _entry(hashes[levels > level], level)
        np.bitwise_or.at(filled, (place % np.uint64(len(filled))).astype(np.int64), bits)
    return filled


@dataclass
class NgramModel:
    """What workers need to score texts, with all, some or none of the filter's segments."""

    filter: np.ndarray
    #: Start and length of each segment in the filter; length 0 for those not held here.
    starts: np.ndarray
    sizes: np.ndarray
    slot_hash: np.ndarray
    slot_count: np.ndarray
    n_tokens: int
    n_distinct: int
    n_texts: int
    mass: float = MASS
    caution: float = CAUTION

    def holding(self, pieces: dict[int, np.ndarray]) -> NgramModel:
        """The model with these segments of the filter."""
        sizes = np.zeros(len(self.sizes), dtype=np.int64)
        sizes[list(pieces)] = [len(p) for p in pieces.values()]
        return replace(self, filter=np.concatenate([np.zeros(0, np.uint64), *(pieces[k] for k in sorted(pieces))]),
                       starts=np.cumsum(sizes) - sizes, sizes=sizes)

    def level(self, hashes: np.ndarray) -> np.ndarray:
        """How many levels of each n-gram the filter holds; 0 for one it has not seen or whose segment is elsewhere."""
        found = np.zeros(len(hashes), dtype=np.int64)
        segment = _segment(hashes, len(self.sizes)).astype(np.int64)
        start, size = self.starts[segment], self.sizes[segment].astype(np.uint64)
        left = np.flatnonzero(size)
        for level in range(len(LEVELS)):
            if not len(left):
                break
            place, bits = _entry(hashes[left], level)
            at = start[left] + (place % size[left]).astype(np.int64)
            left = left[(self.filter[at] & bits) == bits]
            found[left] = level + 1
        return found

    def exact(self, tokens: np.ndarray) -> np.ndarray:
        """Counts of the words that hold a slot; -1 for others."""
        slot = (tokens >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        return np.where(self.slot_hash[slot] == tokens, self.slot_count[slot], -1)

    def share(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.n_tokens + 0.5 * (self.n_distinct + 1))

    def wanted(self, parts: list[Words]) -> np.ndarray:
        """The distinct n-grams whose levels scoring needs, sorted: all pairs, and words that hold no slot."""
        found = []
        for words in parts:
            tokens, _, pairs, _ = token_pairs(words)
            found += [np.unique(tokens[self.exact(tokens) < 0]), pairs]
        return np.unique(np.concatenate(found))

    def score(self, words: Words, wanted: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(log10 probability, start of each text among its tokens, tokens, exact counts or -1).

        ``level`` holds the levels of the ``wanted`` n-grams.
        """
        tokens, _, pairs, starts = token_pairs(words)
        exact = self.exact(tokens)
        least = np.concatenate([[0], LEVELS])
        most = np.concatenate([[0], LEVELS[1:] - 1])
        rare = np.flatnonzero(exact < 0)
        own = level[np.searchsorted(wanted, tokens[rare])]
        count, history = exact.copy(), exact.copy()
        count[rare], history[rare] = least[own], most[own]
        history = np.concatenate([[self.n_texts], history[:-1]])
        history[starts[:-1]] = self.n_texts
        together = np.minimum(least[level[np.searchsorted(wanted, pairs)]], np.minimum(history, np.maximum(count, 1)))
        mass = self.mass + self.caution * history
        chance = (together + mass * self.share(count)) / (history + mass)
        return np.add.reduceat(np.log10(chance), starts[:-1]), starts, tokens, exact


@dataclass
class SegmentedModel:
    """A model whose filter lies in a table (segment, filter)."""

    shared: NgramModel
    table: DataFrame
    #: (first, last) segment of parts that are small enough to load.
    passes: list[tuple[int, int]]

    def __getattr__(self, name: str):
        return getattr(self.shared, name)

    def part(self, first: int, last: int) -> NgramModel:
        """The model with a range of segments, to look up n-grams outside of Spark."""
        rows = self.table.where(F.col("segment").between(first, last)).select("segment", "filter").toLocalIterator()
        return self.shared.holding({r["segment"]: np.frombuffer(r["filter"], np.uint64) for r in rows})


def count_ngrams(docs: DataFrame, segments: int) -> DataFrame:
    """Counts of all words and pairs of ``docs`` (text), a row per segment of hashes.

    Both come as a filter segment, words as hashes and counts too.
    """
    ship_package(docs.sparkSession)

    def handed_on(kind: int, parts: list[np.ndarray]) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(parts), return_counts=True)
        present, places = _by_segment(hashes, segments)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(present), kind), pa.int32()), pa.array(present, pa.int32()),
             pa.array([_packed(hashes[at]) for at in places], pa.binary()),
             pa.array([_packed(counts[at].astype(np.uint32)) for at in places], pa.binary())],
            names=["kind", "segment", "hashes", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for _, texts in text_slices(batch.column("text")):
                tokens, _, pairs, _ = token_pairs(split_words(texts))
                held.append((tokens, pairs))
                if sum(len(t) for t, _ in held) >= BATCH_TOKENS:
                    yield from (handed_on(kind, list(parts)) for kind, parts in enumerate(zip(*held), 1))
                    held = []
        if held:
            yield from (handed_on(kind, list(parts)) for kind, parts in enumerate(zip(*held), 1))

    def summed(hashes: list[bytes], counts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        held = np.concatenate([np.zeros(0, np.uint64), *(_unpacked(x, np.uint64) for x in hashes)])
        n = np.concatenate([np.zeros(0, np.int64), *(_unpacked(x, np.uint32) for x in counts)])
        order = np.argsort(held, kind="stable")
        held, n = held[order], n[order]
        first = np.flatnonzero(np.concatenate([[True], held[1:] != held[:-1]])[:len(held)])
        return held[first], np.add.reduceat(n, first)

    def merge(table: pa.Table) -> pa.Table:
        words, pairs = (summed(*(rows[c].to_pylist() for c in ("hashes", "counts")))
                        for rows in (table.filter(pc.equal(table["kind"], kind)) for kind in (1, 2)))
        exact = [{"hash": h, "n": n} for h, n in zip(words[0].view(np.int64).tolist(), words[1].tolist())]
        filled = build_filter(*(np.concatenate(x) for x in zip(words, pairs)))
        return pa.table({"segment": table["segment"][:1], "filter": pa.array([filled.tobytes()], pa.binary()),
                         "words": pa.array([exact], pa.list_(pa.struct([("hash", pa.int64()), ("n", pa.int64())])))})

    parts = docs.select("text").mapInArrow(count, "kind int, segment int, hashes binary, counts binary")
    return parts.groupBy("segment").applyInArrow(merge, "segment int, filter binary, words array<struct<hash: long, n: long>>")


def train_model(docs: DataFrame, filter_bytes: int = FILTER_BYTES) -> tuple[SegmentedModel, DataFrame]:
    """A model of ``docs`` (text) and the exact count of every word as (hash, n).

    ``filter_bytes`` bounds the parts in which the filter can be loaded, not the filter.
    """
    segments = max(8, (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SEGMENT_BYTES)
    with session_setting(docs.sparkSession, CLEAN_SHUFFLES, "true"):
        counted = stored(count_ngrams(docs, segments), "ngrams")
    counts = stored(counted.select(F.explode("words").alias("w")).select("w.*"), "word-counts")
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v"),
                        F.coalesce(F.sum(F.when(F.col("hash") == int(END.astype(np.int64)), F.col("n"))), F.lit(0)).alias("d")).first()
    slots = (counts.groupBy(F.shiftrightunsigned("hash", 64 - SLOT_BITS).alias("slot"))
             .agg(F.max(F.struct("n", "hash")).alias("top")).select("slot", "top.hash", "top.n").toArrow())
    slot_hash, slot_count = np.zeros(1 << SLOT_BITS, np.uint64), np.full(1 << SLOT_BITS, -1)
    at = slots["slot"].to_numpy()
    slot_hash[at], slot_count[at] = slots["hash"].to_numpy().view(np.uint64), slots["n"].to_numpy()

    passes, room = [(0, -1)], filter_bytes
    for segment, size in sorted(map(tuple, counted.select("segment", F.octet_length("filter")).collect())):
        if size > room and passes[-1][1] >= 0:
            passes.append((segment, segment))
            room = filter_bytes
        passes[-1] = passes[-1][0], segment
        room -= size
    none = np.zeros(segments, dtype=np.int64)
    shared = NgramModel(np.zeros(0, np.uint64), none, none, slot_hash, slot_count, totals["n"], totals["v"], totals["d"])
    return SegmentedModel(shared, counted, passes), counts


def score_texts(docs: DataFrame, model: SegmentedModel, counts: DataFrame) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score for every row of ``docs`` (doc_id, text)."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model.shared)
    segments = len(model.sizes)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Where far more is scored than was learned from, several tasks answer for the same segment.
    spread = 1 + size // (2 * segments * SEGMENT_BYTES)

    def ask(table: pa.Table) -> pa.Table:
        hashes = shared.value.wanted([split_words(texts) for _, texts in text_slices(table["text"])])
        present, places = _by_segment(hashes, segments)
        chunk = table["chunk"][0].as_py()
        return pa.table({"chunk": pa.array([chunk] * len(present), pa.int64()),
                         "segment": pa.array(present, pa.int32()), "share": pa.array([chunk % spread] * len(present), pa.int64()),
                         "hashes": pa.array([_packed(hashes[at]) for at in places], pa.binary())})

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        known = shared.value.holding({k: np.frombuffer(f, np.uint64)
                                      for k, f in zip(held["segment"].to_pylist(), held["filter"].to_pylist())})
        levels = [known.level(_unpacked(x.as_py(), np.uint64)).astype(np.uint8).tobytes() for x in asked["hashes"]]
        return pa.table({"chunk": asked["chunk"], "segment": asked["segment"], "levels": pa.array(levels, pa.binary())})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        known = shared.value
        parts = [(start, split_words(texts)) for start, texts in text_slices(table["text"])]
        wanted = known.wanted([words for _, words in parts])
        level = np.frombuffer(b"".join(answers.sort_by("segment")["levels"].to_pylist()), np.uint8)
        return pa.Table.from_batches([rows(table["doc_id"].slice(start, words.n_texts), known.score(words, wanted, level))
                                      for start, words in parts])

    def rows(ids: pa.ChunkedArray, results: tuple) -> pa.RecordBatch:
        found, starts, tokens, exact = results
        hit = exact >= 0
        base = np.where(hit, np.log10(shared.value.share(np.maximum(exact, 0))), 0.0)
        rare = np.flatnonzero(~hit)
        cuts = np.searchsorted(rare, starts).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [ids.combine_chunks(), pa.array(np.diff(starts), pa.int64()),
             pa.array(np.add.reduceat(hit.astype(np.int64), starts[:-1]), pa.int64()),
             pa.array(np.add.reduceat(base, starts[:-1])), pa.array(found),
             pa.ListArray.from_arrays(pa.array(cuts), pa.array(tokens[rare].view(np.int64)))],
            names=["doc_id", "n_tokens", "n_hit", "base", "score", "rare"])

    # A chunk is the same set of rows each time it is read, and its distinct n-grams don't depend on their order.
    texts = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + size // CHUNK_BYTES)).alias("chunk"),
                        F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = texts.groupBy("chunk").applyInArrow(ask, "chunk long, segment int, share long, hashes binary")
    shares = F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long"))
    held = model.table.select("segment", F.explode(shares).alias("share"), "filter")
    answers = (asked.groupBy("segment", "share").cogroup(held.groupBy("segment", "share"))
               .applyInArrow(answer, "chunk long, segment int, levels binary"))
    found = (texts.groupBy("chunk").cogroup(answers.groupBy("chunk"))
             .applyInArrow(score, "doc_id long, n_tokens long, n_hit long, base double, score double, rare array<long>"))
    with session_setting(spark, CLEAN_SHUFFLES, "true"):
        scored = stored(found.withColumn("row", F.monotonically_increasing_id()), "scores")
    shared.destroy()
    share = (F.coalesce("n", F.lit(0)) + 0.5) / (model.n_tokens + 0.5 * (model.n_distinct + 1))
    looked_up = (scored.select("row", F.explode("rare").alias("hash")).join(counts, "hash", "left")
                 .groupBy("row").agg(F.count("n").alias("n_rare"), F.sum(F.log10(share)).alias("base_rare")))
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_hit") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (F.col("base") + F.coalesce("base_rare", F.lit(0.0))).alias("base_score"), "score")


def model_score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents under a model of the four folds that are not held out."""
    docs = read_text_table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    model, counts = train_model(docs.where(~held_out(1)))
    return score_texts(docs, model, counts).select(
        "doc_id", held_out(1).alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
