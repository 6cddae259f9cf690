"""Language identification with error-correcting output codes.

Each language gets a codeword. For each bit, a binary classifier over byte
n-grams tells the languages with a 1 from those with a 0. A text's language is
the codeword with the least loss against all bits, where each bit weighs as
much as it proved reliable for that language. Wrong bits are outvoted by the
others, and a text whose two best codewords lie close together is flagged.

Training takes a sample of labelled documents, ``DOCS_PER_LANGUAGE`` for each
language on average, chosen by a hash of their text; it is the only part that
does not cover all rows. The model's size depends on the number of languages.

Defined results: a null text or one without a letter is ``und``, with score 0.
Without labelled documents every text is. Rows without a language are not
learned from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from imgtune.llm.tables import held_out, map_texts, read_text_table
from imgtune.llm.words import text_slices
from imgtune.session import ship_package

DOCS_PER_LANGUAGE = 4000
#: N-grams are hashed to so many features.
FEATURES = 1 << 16
UNDETERMINED = "und"

#: ASCII letters fold to lower case, and other ASCII characters count as a gap between words.
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = 32
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(feature of the three bytes at each place, start of each text among them)."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:][:len(texts) + 1]
    raw = texts.buffers()[2]
    data = _FOLD[np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]]] if raw else np.zeros(0, np.uint32)
    data = np.concatenate([data, np.full(2, 32, np.uint32)])
    key = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    return (key * np.uint32(2654435761)) >> np.uint32(16), offsets - offsets[0]


def codewords(n: int, seed: int = 3) -> np.ndarray:
    """+1/-1 codewords for ``n`` languages, far apart from each other.

    Up to seven languages use every way to split them in two; more get the
    best of many random codes of about ten bits per doubling.
    """
    if n <= 7:
        splits = [[1 if i == 0 or s >> (i - 1) & 1 else -1 for i in range(n)] for s in range(2 ** (n - 1) - 1)]
        return np.array(splits or [[1] * n], dtype=np.int8).T
    rng, best, apart = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = rng.choice(np.array([-1, 1], np.int8), (n, 10 * int(np.ceil(np.log2(n)))))
        distance = (code.shape[1] - code.astype(int) @ code.T.astype(int)) // 2
        nearest = distance[~np.eye(n, dtype=bool)].min()
        if nearest > apart and (np.abs(code.sum(axis=0)) < n).all():
            best, apart = code, nearest
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    #: Log-odds per feature and bit.
    odds: np.ndarray
    #: How much each bit counts for each language; rows sum to 1.
    trust: np.ndarray

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Each classifier's output between -1 and 1, per text."""
        grams, bounds = _grams(texts)
        scores = np.zeros((len(texts), self.odds.shape[1]))
        filled = np.flatnonzero(np.diff(bounds))
        if len(filled):
            scores[filled] = np.add.reduceat(self.odds[grams], bounds[:-1][filled], axis=0)
        lengths = np.maximum(np.diff(bounds), 1)[:, None]
        # The sum grows with the length; its square root keeps short texts from looking certain.
        return np.tanh(scores / np.sqrt(lengths) / 2)

    def decode(self, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(language, its score from 0 to 1, is it ambiguous?) per text."""
        losses = np.einsum("tlb,lb->tl", np.exp(-bits[:, None, :] * self.code[None]), self.trust)
        likely = np.exp(-6 * (losses - losses.min(axis=1, keepdims=True)))
        likely /= likely.sum(axis=1, keepdims=True)
        best = likely.argmax(axis=1)
        return best, likely.max(axis=1), likely.max(axis=1) < 0.6


def _per_language(rows: DataFrame, fn, schema: str) -> DataFrame:
    return map_texts(rows.select("lang", "text"), fn, schema)


def train_languages(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel | None:
    """A model from (text, lang) rows; None where no row has both."""
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*[F.lit(x) for l in languages for x in (l, min(1.0, docs_per_language / sizes[l]))])
    sample = labelled.where(chosen < share[F.col("lang")])

    def count(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
        grams, bounds = _grams(texts)
        lang = rows.column("lang").dictionary_encode()
        owner = np.repeat(lang.indices.to_numpy(zero_copy_only=False), np.diff(bounds)).astype(np.int64)
        keys, counts = np.unique(owner * FEATURES + grams, return_counts=True)
        return pa.RecordBatch.from_arrays(
            [lang.dictionary.take(pa.array(keys // FEATURES)), pa.array(keys % FEATURES, pa.int64()), pa.array(counts, pa.int64())],
            names=["lang", "feature", "n"])

    found = (_per_language(sample, count, "lang string, feature long, n long")
             .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    table = np.full((len(languages), FEATURES), 0.5)
    table[np.searchsorted(languages, found["lang"]), found["feature"]] += found["n"]
    table /= table.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    odds = np.zeros((FEATURES, code.shape[1]), dtype=np.float32)
    for b in range(code.shape[1]):
        ones, zeros = code[:, b] > 0, code[:, b] < 0
        if ones.any() and zeros.any():
            odds[:, b] = np.log(table[ones].mean(axis=0)) - np.log(table[zeros].mean(axis=0))
    model = LanguageModel(languages, code, odds, np.full(code.shape, 1 / code.shape[1]))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def right_bits(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
        known = shared.value
        which = np.searchsorted(known.languages, rows.column("lang").to_pylist())
        right = (np.sign(known.bits(texts)) == known.code[which]).astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [rows.column("lang"), pa.array(right.tolist(), pa.list_(pa.int64()))], names=["lang", "bits"])

    tested = (_per_language(sample, right_bits, "lang string, bits array<long>")
              .select("lang", F.posexplode("bits").alias("bit", "right"))
              .groupBy("lang", "bit").agg(F.avg("right").alias("right")).collect())
    for r in tested:
        model.trust[languages.index(r["lang"]), r["bit"]] = max(r["right"], 0.01)
    model.trust /= model.trust.sum(axis=1, keepdims=True)
    return model


def identified(text: Column, model: LanguageModel | None, spark: SparkSession) -> Column:
    """A struct of lang_pred, score and ambiguous for a column of texts."""
    readable = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    if model is None:
        return unknown
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double, ambiguous: boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        known = shared.value
        parts = [pa.array([], pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())]))]
        for _, some in text_slices(texts):
            best, score, unsure = known.decode(known.bits(some))
            parts.append(pa.StructArray.from_arrays(
                [pa.array([known.languages[b] for b in best], pa.string()), pa.array(score), pa.array(unsure)],
                names=["lang_pred", "score", "ambiguous"]))
        return pa.concat_arrays(parts)

    return F.when(readable, predict(text)).otherwise(unknown)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred, score and ambiguous for every row of ``docs`` (doc_id, text)."""
    found = docs.select("doc_id", identified(F.col("text"), model, docs.sparkSession).alias("found"))
    return found.select("doc_id", "found.*")


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose language cannot be told; missing languages are filled in."""
    model = train_languages(docs)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       identified(F.col("text"), model, docs.sparkSession).alias("found"))
    told = rows.where("not found.ambiguous")
    return told.select(*[(F.coalesce("row.lang", "found.lang_pred") if c == "lang" else F.col(f"row.`{c}`")).alias(c)
                         for c in docs.columns])


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language, learned from the four folds that are not held out."""
    docs = read_text_table(spark, folder, "documents")
    model = train_languages(docs.where(~held_out(0)))
    return identify_languages(docs, model).select("doc_id", held_out(0).alias("held_out"), "lang_pred", "score", "ambiguous")
