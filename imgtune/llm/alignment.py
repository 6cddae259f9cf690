"""Aligning the tokens of two tokenizers over the same texts.

A text's tokens under both tokenizers cover the same bytes. Where tokens of both
end at the same byte, they fall into groups that say the same. Groups are found by
pointer jumping: every token points to the farthest-right token of the other
tokenizer that it overlaps, and all pointers of many texts are doubled at once
until each has reached the last token of its group, which names the group.

Groups repeat as words do. So each task deals its texts into blocks, and a block
lists every distinct group once; a document is a row of numbers in its block's
list. How often two ids overlap in the whole corpus is then summed up over the
lists, not over all tokens, and goes back to the blocks the same way.

Defined results: null and empty texts have no tokens, and neither have texts that
the tokens don't give back byte for byte. Strings of special tokens are plain text.
Rows without an id, and rows that share one, each count as a document.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imgtune.llm.bpe import byte_symbols
from imgtune.llm.tables import read_text_table
from imgtune.llm.words import mixed, text_slices
from imgtune.session import ship_package, stored

#: How byte-level vocabularies split texts before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A block ends when it lists so many distinct groups, or covers so many bytes of text.
BLOCK_GROUPS, BLOCK_BYTES = 1 << 18, 64 << 20

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, block long, codes binary, "
           "listed array<struct<code: int, pair: long, n: long>>")


class TokenizerPair:
    """A byte-level tokenizer (A) and a piece tokenizer (B), from the contents of their files."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes) -> None:
        spec = json.loads(byte_vocabulary)
        special = {t["content"] for t in spec["added_tokens"]}
        byte_of = {ord(symbol): byte for byte, symbol in enumerate(byte_symbols())}
        ranks = {bytes(map(byte_of.__getitem__, map(ord, token))): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self.byte_level = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.bytes_b = [bytes([int(self.pieces.id_to_piece(i)[3:5], 16)]) if self.pieces.is_byte(i)
                        else self.pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(len(self.pieces))]
        self.length_a = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, i in ranks.items():
            self.length_a[i] = len(token)
        self.length_b = np.array([len(b) for b in self.bytes_b], dtype=np.int64)

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of both; none for texts that B doesn't give back (A always does)."""
        a, b = [], []
        for text, pieces in zip(texts, self.pieces.encode(texts, num_threads=1)):
            same = text and b"".join(map(self.bytes_b.__getitem__, pieces)) == b" " + text.encode()
            a.append(self.byte_level.encode_ordinary(" " + text) if same else [])
            b.append(pieces if same else [])
        return a, b


def packed(codes: np.ndarray) -> bytes:
    """Numbers as bytes, all lowest bytes first: most others are zero then and compress to nothing."""
    return codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(codes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(codes, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of A and of B the last B token of its group, from the bytes where tokens end."""
    n = len(ends_a)
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    own = np.arange(n, n + len(ends_b))
    points_to = np.concatenate([n + over_a, np.where(ends_a[over_b] == ends_b, own, over_b)]) if n else own
    while True:
        further = points_to[points_to]
        if np.array_equal(further, points_to):
            return points_to[:n] - n, points_to[n:] - n
        points_to = further


class Block:
    """The distinct groups of some texts, numbered as they are met."""

    def __init__(self, number: int) -> None:
        self.number, self.bytes = number, 0
        self.code: dict[int, int] = {}
        self.text: list[str] = []
        self.pairs: list[np.ndarray] = []
        self.counts = np.zeros(0, dtype=np.int64)

    def add(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(code, last B token) of each group of aligned tokens."""
        group_a, group_b = group_ends(ends_a, ends_b)
        last, first_b = np.unique(group_b, return_index=True)
        first_a = np.searchsorted(group_a, last)
        cuts = np.union1d(ends_a, ends_b)
        pairs = (a[np.searchsorted(ends_a, cuts)] << 32) | b[np.searchsorted(ends_b, cuts)]
        first_link = np.concatenate([[0], np.searchsorted(cuts, ends_b[last], side="right")])
        place = np.arange(len(pairs)) - np.repeat(first_link[:-1], np.diff(first_link))
        hashes = np.add.reduceat(mixed(mixed(pairs.astype(np.uint64)) + place.astype(np.uint64)), first_link[:-1])
        distinct, example, which, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        codes = np.empty(len(distinct), dtype=np.int32)
        next_a, next_b = np.append(first_a, len(a)), np.append(first_b, len(b))
        for i, (h, g) in enumerate(zip(distinct.tolist(), example.tolist())):
            code = self.code.get(h)
            if code is None:
                code = self.code[h] = len(self.text)
                self.text.append(",".join(map(str, a[next_a[g]:next_a[g + 1]].tolist())) + "|"
                                 + ",".join(map(str, b[next_b[g]:next_b[g + 1]].tolist())))
                self.pairs.append(pairs[first_link[g]:first_link[g + 1]])
            codes[i] = code
        self.counts = np.concatenate([self.counts, np.zeros(len(self.text) - len(self.counts), dtype=np.int64)])
        self.counts[codes] += counts
        return codes[which], last

    def listed(self) -> pa.RecordBatch:
        """The block's own row: the id pairs of each group, and how often the group occurs."""
        lengths = [len(p) for p in self.pairs]
        columns = [np.repeat(np.arange(len(lengths), dtype=np.int32), lengths),
                   np.concatenate([np.zeros(0, np.int64), *self.pairs]), np.repeat(self.counts, lengths)]
        entries = pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["code", "pair", "n"])
        return _rows(1, block=pa.array([self.number]), listed=pa.ListArray.from_arrays(pa.array([0, len(entries)], pa.int32()), entries))


_TYPES = {"doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(),
          "groups": pa.string(), "block": pa.int64(), "codes": pa.binary(),
          "listed": pa.list_(pa.struct([("code", pa.int32()), ("pair", pa.int64()), ("n", pa.int64())]))}


def _rows(n: int, **columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([columns.get(name, pa.nulls(n, kind)) for name, kind in _TYPES.items()], names=list(_TYPES))


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: bytes) -> DataFrame:
    """The token groups of every row of ``docs`` (doc_id, text), and the lists of their blocks.

    A document's row has doc_id, the numbers of tokens, groups and overlapping
    token pairs, ``groups`` as ``a1,a2|b1;a3|b2,b3`` (ids of A, then of B), and
    ``codes``, its groups as ``packed`` numbers in the list of its ``block``. A block's row
    has only ``block`` and ``listed``: the id pairs (A's id in the upper 32 bits)
    of each code, and how often the code occurs.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((byte_vocabulary, piece_model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(*shared.value)
        number = TaskContext.get().partitionId() << 32
        block = Block(number)
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                ids_a, ids_b = pair.encode(texts.to_pylist())
                n_a, n_b = (np.array([len(x) for x in ids], dtype=np.int64) for ids in (ids_a, ids_b))
                a, b = (np.fromiter((i for x in ids for i in x), np.int64, n.sum()) for ids, n in ((ids_a, n_a), (ids_b, n_b)))
                codes, last = (np.zeros(0, np.int32),) * 2
                if len(a):
                    codes, last = block.add(a, b, np.cumsum(pair.length_a[a]), np.cumsum(pair.length_b[b]))
                bounds = np.concatenate([[0], np.searchsorted(last, np.cumsum(n_b))])
                words = [block.text[c] for c in codes.tolist()]
                groups = [";".join(words[i:j]) for i, j in zip(bounds.tolist(), bounds[1:].tolist())]
                n_groups = np.diff(bounds)
                yield _rows(len(texts), doc_id=batch.column("doc_id").slice(start, len(texts)), n_a=pa.array(n_a), n_b=pa.array(n_b),
                            n_groups=pa.array(n_groups), n_links=pa.array(n_a + n_b - n_groups), groups=pa.array(groups, pa.string()),
                            block=pa.array(np.full(len(texts), block.number)),
                            codes=pa.array([packed(codes[i:j]) for i, j in zip(bounds, bounds[1:])], pa.binary()))
                block.bytes += texts.nbytes
                if len(block.text) >= BLOCK_GROUPS or block.bytes >= BLOCK_BYTES:
                    yield block.listed()
                    number += 1
                    block = Block(number)
        yield block.listed()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """a, b, n: how often tokens with these ids overlap in the whole corpus."""
    pairs = aligned.where("listed is not null").select(F.inline("listed"))
    return pairs.groupBy("pair").agg(F.sum("n").alias("n")).select(
        F.shiftright("pair", 32).cast("int").alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), "n")


def link_support(aligned: DataFrame) -> DataFrame:
    """Per document how well its links are supported: n_best and count_sum beside its other columns.

    ``aligned`` is a stored result of ``align_tokens``. ``count_sum`` adds up the
    corpus-wide counts of a document's links, and ``n_best`` counts those that no
    other id of A exceeds for the same id of B.
    """
    counts = stored(pair_counts(aligned), "pair-counts")
    # One row per id of B, so the vocabulary bounds what is broadcast.
    best = F.broadcast(counts.groupBy("b").agg(F.max("n").alias("most")))
    rated = counts.join(best, "b").select(
        F.shiftleft(F.col("a").cast("long"), 32).bitwiseOR(F.col("b").cast("long")).alias("pair"), F.col("n").alias("count"),
        (F.col("n") == F.col("most")).cast("long").alias("best"))
    listed = aligned.where("listed is not null").select(F.col("block").alias("of_block"), F.inline("listed"))
    by_code = listed.join(rated, "pair").groupBy("of_block", "code").agg(F.sum("best").alias("best"), F.sum("count").alias("count"))
    documents = aligned.where("listed is null").drop("listed")
    kept = [c for c in documents.columns if c not in ("block", "codes")]

    def add_up(texts: pa.Table, codes: pa.Table) -> pa.Table:
        found = [unpacked(codes) for codes in texts["codes"].to_pylist()]
        ends = np.cumsum([len(x) for x in found], dtype=np.int64)
        at = np.concatenate([np.zeros(0, np.uint32), *found])
        sums = []
        for name in ("best", "count"):
            of_code = np.zeros(codes.num_rows + 1, dtype=np.int64)
            of_code[codes["code"].to_numpy()] = codes[name].to_numpy()
            running = np.concatenate([[0], np.cumsum(of_code[at])])
            sums.append(pa.array(np.diff(running[ends], prepend=0)))
        return texts.select(kept).append_column("n_best", sums[0]).append_column("count_sum", sums[1])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(kept).schema)
    return (documents.groupBy("block").cogroup(by_code.groupBy("of_block"))
            .applyInArrow(add_up, f"{schema}, n_best long, count_sum long"))


def read_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """The files byte_bpe_50k.json and piece_bpe_32k.model of a folder; by default the one TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f, \
            open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as g:
        return f.read(), g.read()


def alignment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token groups and links of every document, with a digest of the groups."""
    aligned = align_tokens(read_text_table(spark, folder, "documents"), *read_tokenizers())
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    found = link_support(stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
