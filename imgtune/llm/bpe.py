"""Byte-pair encoding and decoding with a public tokenizer's vocabulary file.

Reads ``tokenizers`` JSON files of the kind with word ends: text is composed
(NFC), lower-cased and split into words, and each word's bytes are merged on
their own. A word is held as one contiguous array of parts with the ranks of
adjacent pairs beside it: the least rank is found by a scan, its boundary is
deleted and only the two neighbouring ranks are looked up again. Words repeat
far more often than they are new, so each task remembers the words it met.

Defined results: a null text counts as empty and has no tokens. Strings of the
file's special tokens become those tokens, as in the ``tokenizers`` library.
Ids equal that library's for all characters that Unicode has assigned.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
import weakref

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imgtune.llm.tables import map_texts, read_text_table

#: Words remembered per task; when full, it starts anew.
REMEMBERED = 100_000
#: Above this many parts a scan per merge costs more than a heap.
SHORT_WORD = 200
#: A pair's rank and the token it makes are one number, so that ranks compare fast.
_ID_BITS = 24
_ID_MASK = (1 << _ID_BITS) - 1
_NO_PAIR = 1 << 62
#: Python splits at these control characters, while vocabularies don't count them as white space.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves; the others follow from code point 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    symbols, extra = [], 256
    for byte in range(256):
        symbols.append(chr(byte) if byte in printable else chr(extra))
        extra += byte not in printable
    return symbols


class WordBpe:
    """Encoder and decoder for one vocabulary file, given as its JSON text."""

    def __init__(self, description: str) -> None:
        spec = json.loads(description)
        model, vocab = spec["model"], spec["model"]["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        symbols = byte_symbols()
        self.inner = [vocab[s] for s in symbols]
        self.last = [vocab[s + suffix] for s in symbols]
        self.pairs = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.pairs[vocab[left], vocab[right]] = rank << _ID_BITS | vocab[left + right]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = [""] * (max([*vocab.values(), *special.values()]) + 1)
        for token, i in [*vocab.items(), *special.items()]:
            self.strings[i] = token
        self.special = {s: np.uint32(i).tobytes() for s, i in special.items()}
        self.special_pattern = (regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")
                                if special else None)
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.known = _KnownWords(self)

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word's bytes."""
        parts = [self.inner[b] for b in word[:-1]] + [self.last[word[-1]]]
        if len(parts) > SHORT_WORD:
            return self._merge_long(parts)
        look = self.pairs.get
        ranks = [look(pair, _NO_PAIR) for pair in zip(parts, parts[1:])]
        while ranks:
            best = min(ranks)
            if best == _NO_PAIR:
                break
            at = ranks.index(best)
            parts[at] = best & _ID_MASK
            del parts[at + 1], ranks[at]
            if at < len(ranks):
                ranks[at] = look((parts[at], parts[at + 1]), _NO_PAIR)
            if at:
                ranks[at - 1] = look((parts[at - 1], parts[at]), _NO_PAIR)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order, for words where scanning would be quadratic."""
        after, before = [*range(1, len(parts) + 1)], [*range(-1, len(parts) - 1)]
        heap = [(self.pairs[p], i, *p) for i, p in enumerate(zip(parts, parts[1:])) if p in self.pairs]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= len(parts) or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = rank & _ID_MASK, -1, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(parts) and (p := (parts[k], parts[after[k]])) in self.pairs:
                    heapq.heappush(heap, (self.pairs[p], k, *p))
        return [p for p in parts if p >= 0]

    def encode(self, text: str) -> bytes:
        """Token ids of a text, as little-endian unsigned 32-bit integers."""
        if self.special_pattern is None or not self.special_pattern.search(text):
            return self._encode_plain(text)
        return b"".join(self.special.get(piece) or self._encode_plain(piece)
                        for piece in self.special_pattern.split(text))

    def _encode_plain(self, text: str) -> bytes:
        # str.lower() treats a sigma at a word's end apart, which lower-casing by character does not.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        pieces = self.words.findall(text) if _SEPARATORS.search(text) else text.split()
        return b"".join(map(self.known.__getitem__, pieces))

    def decode(self, ids: bytes) -> str:
        """The text of token ids: the tokens' strings with a space between."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


class _KnownWords(dict):
    """Encoded pieces of text without white space; a missing one is encoded when it is asked for."""

    def __init__(self, bpe: WordBpe) -> None:
        super().__init__()
        # A weak reference, so that an encoder and its words are freed as soon as their task ends.
        self.bpe = weakref.proxy(bpe)

    def __missing__(self, piece: str) -> bytes:
        ids: list[int] = []
        for word in self.bpe.words.findall(piece):
            ids += self.bpe.merge(word.encode())
        encoded = np.array(ids, dtype="<u4").tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        if len(piece) < SHORT_WORD:
            self[piece] = encoded
        return encoded


def read_vocabulary(spark: SparkSession, path: str | None = None) -> str:
    """A vocabulary file's text; by default word_bpe_49k.json in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, vocabulary: str, decode: bool = False) -> DataFrame:
    """doc_id, n_tokens, ids (binary, little-endian unsigned 32-bit) and, on request, the decoded text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    made: list[WordBpe] = []

    def encode(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
        if not made:
            made.append(WordBpe(shared.value))
        ids = [made[0].encode(text) for text in texts.to_pylist()]
        columns = [rows.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
        if decode:
            columns.append(pa.array([made[0].decode(x) for x in ids], pa.string()))
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids", "decoded"][:len(columns)])

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), encode,
                     "doc_id long, n_tokens long, ids binary" + ", decoded string" * decode)


def encoding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    encoded = encode_documents(read_text_table(spark, folder, "documents"), read_vocabulary(spark), decode=True)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
