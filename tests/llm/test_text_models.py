"""Language identification, n-gram scores and quality rules."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from imgtune.llm import language, ngram_model, quality
from imgtune.llm.ngram_model import token_pairs
from imgtune.llm.words import split_words, text_slices


def test_codewords_lie_apart():
    for n in (2, 4, 7, 30):
        code = language.codewords(n).astype(int)
        distance = (code.shape[1] - code @ code.T) // 2
        assert distance[~np.eye(n, dtype=bool)].min() >= (1 if n == 2 else code.shape[1] // 5)


def test_languages(docs, rows, no_docs):
    found = {r["doc_id"]: r for r in language.identify_languages(docs, language.train_languages(docs)).collect()}
    for doc_id, text, lang, *_ in rows:
        if not re.search("[a-z]", text or ""):
            assert (found[doc_id]["lang_pred"], found[doc_id]["score"], found[doc_id]["ambiguous"]) == ("und", 0.0, True)
        elif lang and len(text) > 100:
            assert found[doc_id]["lang_pred"] == lang and 0.5 < found[doc_id]["score"] <= 1
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns
    assert {d for d, text, *_ in rows if len(text or "") > 100} <= {r["doc_id"] for r in kept.collect()}
    assert kept.where("lang is null").count() == 0
    assert language.train_languages(no_docs) is None and language.keep_identified(no_docs).count() == 0


def test_held_out_languages(spark, medium):
    found = language.language_report(spark, medium).join(spark.read.parquet(f"{medium}/documents.parquet"), "doc_id")
    held = found.where("held_out and lang is not null").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in held]) > 0.98


def test_counts_and_base_scores(docs, rows, no_docs, monkeypatch):
    monkeypatch.setattr(ngram_model, "BATCH_TOKENS", 500)
    model, counts = ngram_model.train_model(docs.where("doc_id % 2 = 0"))
    texts = {d: [*(text or "").encode().lower().split(), None] for d, text, *_ in rows}
    known = Counter(w for d, text in texts.items() if d % 2 == 0 for w in text)
    n, v = sum(known.values()), len(known)
    assert (model.n_tokens, model.n_distinct) == (n, v)
    # Half the slots empty: their words take the way through the join.
    model.slot_hash[::2] = 0
    for r in ngram_model.score_texts(docs, model, counts).collect():
        text = texts[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"]) == (len(text), sum(w in known for w in text))
        assert r["base_score"] == pytest.approx(sum(math.log10((known[w] + 0.5) / (n + 0.5 * (v + 1))) for w in text))
        assert r["score"] < 0
    empty, none = ngram_model.train_model(no_docs)
    assert ngram_model.score_texts(no_docs, empty, none).count() == 0


def test_filter_holds_every_count():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 1 << 63, 5000, dtype=np.uint64)
    counts = rng.integers(1, 300, 5000)
    bits = ngram_model.build_filter(hashes, counts)
    model = ngram_model.NgramModel(bits, np.zeros(1, int), np.array([len(bits)]), None, None, 1, 1, 1)
    want = np.searchsorted(ngram_model.LEVELS, counts, side="right")
    level = model.level(hashes)
    assert (level >= want).all() and (level > want).mean() < 0.05
    assert (model.level(rng.integers(0, 1 << 63, 5000, dtype=np.uint64)) > 0).mean() < 0.05


def test_every_pair_is_held_in_passes_of_bounded_size(docs):
    whole, counts = ngram_model.train_model(docs)
    most = whole.part(*whole.passes[0]).filter.nbytes // 3
    small, _ = ngram_model.train_model(docs, filter_bytes=most)
    parts = [small.part(*segments) for segments in small.passes]
    assert len(whole.passes) == 1 < len(parts) and all(p.filter.nbytes <= most for p in parts)
    texts = next(texts for _, texts in text_slices(docs.select("text").toArrow()["text"], 1 << 30))
    pairs, seen = np.unique(token_pairs(split_words(texts))[2], return_counts=True)
    want = np.searchsorted(ngram_model.LEVELS, seen, side="right")
    for level in (whole.part(*whole.passes[0]).level(pairs), sum(p.level(pairs) for p in parts)):
        assert (level >= want).all() and (level > want).mean() < 0.05
    one, several = (sorted(map(tuple, ngram_model.score_texts(docs, m, counts).collect())) for m in (whole, small))
    assert len(one) == docs.count() and one == several


def test_texts_are_scored_without_loading_the_filter(docs, monkeypatch):
    rows = docs.select("doc_id", "text")
    rows = rows.unionByName(rows.where("doc_id % 3 = 0")).unionByName(rows.limit(5).selectExpr("null as doc_id", "text"))
    model, counts = ngram_model.train_model(docs)
    want = sorted(map(str, ngram_model.score_texts(rows, model, counts).collect()))
    # Far more text than was learned from, in many small chunks.
    monkeypatch.setattr(ngram_model, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(ngram_model, "SEGMENT_BYTES", 2000)
    monkeypatch.setattr(ngram_model.SegmentedModel, "part", None)
    assert sorted(map(str, ngram_model.score_texts(rows, model, counts).collect())) == want and len(want) == rows.count()


def test_repeated_text_scores_better(spark, medium):
    scores = ngram_model.model_score_report(spark, medium).where("held_out").toPandas()
    assert scores["score"].sum() > scores["base_score"].sum()


def test_measures(docs, rows):
    for r in quality.text_measures(docs).collect():
        text = next(t for d, t, *_ in rows if d == r["doc_id"]) or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.split()]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(i, i + 3)}
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"], r["n_distinct"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated), len(set(words)))


def test_quality_agrees_with_labels(spark, medium, no_docs):
    judged = quality.quality_report(spark, medium).join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id")
    found = judged.where("not base_failed").toPandas()
    assert (found["kept"] == (found["quality"] == 1)).mean() > 0.95
    assert quality.judge_quality(no_docs).count() == 0


def test_prose_of_any_language_stays(spark, medium):
    given = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text", "lang")
    rng = random.Random(5)
    # Made-up prose: function words among random syllables, and a script without spaces.
    russian = "и в не на что с по как это он к но из у за от так же для".split()

    def sentence(lang):
        if lang == "zh":
            return "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(rng.randrange(15, 40))) + "。"
        words = [rng.choice(russian) if rng.random() < 0.3 else "".join(rng.choices("абвгдеиклмнопрст", k=7)) for _ in range(11)]
        return " ".join(words) + ". "

    n = given.count()
    added = [(10**9 + i, ("\n" if lang == "zh" else "").join(sentence(lang) for _ in range(60)), lang)
             for i, lang in enumerate(["ru", "zh", None] * (n // 3))]
    judged = quality.judge_quality(given.unionByName(spark.createDataFrame(added, given.schema))).select("doc_id", "p_good")
    new = judged.where(f"doc_id >= {10**9}").toPandas()
    assert len(new) == len(added) and (new["p_good"] >= 0.5).mean() > 0.99
    known = judged.join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id").where("quality = 1").toPandas()
    assert (known["p_good"] >= 0.5).mean() > 0.95
