"""Document quality by weak supervision.

Several rules each vote good, vote bad or abstain. How far each vote can be
trusted is not set by hand: expectation-maximisation estimates, over all
documents, how often a rule casts each vote on good and on bad ones. A document
stays when the votes on it make it more likely good than bad, so one rule that
errs does not throw out a clean document.

Only the number of documents per combination of votes reaches the Spark driver,
at most three to the number of rules, whatever the size of the corpus.

Defined results: null and empty texts have no words and fail the length rule.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from imgtune.llm.tables import map_texts, read_text_table
from imgtune.llm.words import mixed, run_hashes, split_words
from imgtune.session import stored

GOOD, BAD, ABSTAIN = 1, 0, 2
_SYMBOLS = b"#*$%&|<>"

#: A language's function words are its most frequent ones, found in this share of its documents or more.
FUNCTION_WORDS, IN_DOCS = 30, 0.25
#: Languages with fewer documents, or whose frequent words make up less of their text, have no list.
LEAST_DOCS, LEAST_SHARE = 20, 0.1
#: Full stops of scripts that need no space after them: the ideographic ones and the danda.
_STOPS = [mark.encode() for mark in "。！？।"]


def _flags(data: np.ndarray, characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table[data]


def _sums(flags: np.ndarray, text_start: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[text_start])


def _repeats(texts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: does it occur twice or more in its text, and did it occur earlier there?"""
    keys = mixed(hashes + mixed(texts.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    earlier, several = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    earlier[order[1:]] = same
    several[order[1:]] = same
    several[order[:-1]] |= same
    return several, earlier


def function_words(docs: DataFrame) -> dict[str, np.ndarray]:
    """Hashes of each language's function words, counted over all of ``docs`` (lang, text).

    Languages written without spaces between words have none, nor do rare ones.
    """
    sizes = docs.where("lang is not null").groupBy("lang").agg(F.count("*").alias("size")).where(F.col("size") >= LEAST_DOCS)

    def count(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
        words = split_words(texts, fold=False)
        codes = rows.column("lang").dictionary_encode()
        code = codes.indices.to_numpy()[words.text]
        _, earlier = _repeats(words.text, words.hash)
        keys, first, which = np.unique(mixed(words.hash + mixed(code.astype(np.uint64))), return_index=True, return_inverse=True)
        n_words = np.bincount(code, minlength=len(codes.dictionary))
        lang = np.concatenate([code[first], np.arange(len(codes.dictionary))])
        return pa.RecordBatch.from_arrays(
            [codes.dictionary.take(pa.array(lang)),
             pa.array([*words.hash[first].view(np.int64).tolist(), *[None] * len(codes.dictionary)], pa.int64()),
             pa.array(np.concatenate([np.bincount(which[~earlier], minlength=len(keys)), 0 * n_words])),
             pa.array(np.concatenate([np.bincount(which, minlength=len(keys)), n_words]))], names=["lang", "hash", "docs", "n"])

    counted = (map_texts(docs.where("lang is not null").select("lang", "text"), count, "lang string, hash long, docs long, n long")
               .groupBy("lang", "hash").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n")))
    frequent = counted.join(F.broadcast(sizes), "lang").where((F.col("docs") >= IN_DOCS * F.col("size")) | F.col("hash").isNull())
    found: dict[str, list] = {}
    for r in frequent.collect():
        found.setdefault(r["lang"], []).append((r["hash"] is None, r["n"], r["hash"]))
    lists = {}
    for lang, rows in found.items():
        total = sum(n for is_total, n, _ in rows if is_total)
        top = sorted(((n, h) for is_total, n, h in rows if not is_total), reverse=True)[:FUNCTION_WORDS]
        if top and sum(n for n, _ in top) >= LEAST_SHARE * total:
            lists[lang] = np.array([h for _, h in top], dtype=np.int64).view(np.uint64)
    return lists


def _sentences(data: np.ndarray, spaces: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many sentences end in each text."""
    last = np.ones(len(data), dtype=bool)
    last[:-1] = spaces[1:]
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    ends = last & _flags(data, b".!?")
    for stop in _STOPS:
        ends[2:] |= (data[:-2] == stop[0]) & (data[1:-1] == stop[1]) & (data[2:] == stop[2])
    return _sums(ends, bounds)


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id and, per whole text, counts of words, characters, symbols, lines and repeats.

    n_repeat_words counts the words that lie in a window of three words which
    occurs twice or more in the text; n_dup_lines the lines with a word that
    equal an earlier line. has_list tells whether the function words of the
    document's language are known.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct",
             "n_capitals", "n_exclamations", "n_function_words", "has_list", "n_sentences"]
    lists = function_words(docs)
    number = {lang: i for i, lang in enumerate(lists)}
    common = np.concatenate([np.zeros(0, np.uint64), *(mixed(h + mixed(np.array([i], np.uint64))) for i, h in enumerate(lists.values()))])

    def measure(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
        words = split_words(texts, fold=False)
        data, bounds = words.data, words.text_start
        lead = (data & 0xC0) != 0x80
        spaces = _flags(data, b"\t\n\v\f\r ")
        windows, at = run_hashes(words, 3)
        several, _ = _repeats(words.text[at], windows)
        repeated = np.zeros(len(words.hash), dtype=bool)
        for i in range(3):
            repeated[at[several] + i] = True

        # A line is what lies between line feeds; its hash covers white space too.
        line_text, line_hash, has_word = _lines(words)
        _, earlier = _repeats(line_text[has_word], line_hash[has_word])
        n = len(texts)
        _, seen = _repeats(words.text, words.hash)
        lang = np.array([number.get(x, -1) for x in rows.column("lang").to_pylist()], dtype=np.int64)
        own = mixed(words.hash + mixed(lang.astype(np.uint64))[words.text])
        values = [words.counts(), _sums(lead & ~spaces, bounds), _sums(_flags(data, _SYMBOLS), bounds),
                  np.bincount(line_text[has_word][earlier], minlength=n), np.bincount(words.text[repeated], minlength=n),
                  np.bincount(line_text[has_word], minlength=n), np.bincount(words.text[~seen], minlength=n),
                  _sums((data >= 65) & (data <= 90), bounds), _sums(data == 33, bounds),
                  np.bincount(words.text[np.isin(own, common)], minlength=n), (lang >= 0).astype(np.int64),
                  _sentences(data, spaces, bounds)]
        return pa.RecordBatch.from_arrays([rows.column("doc_id"), *[pa.array(v, pa.int64()) for v in values]],
                                          names=["doc_id", *names])

    return map_texts(docs.select(F.col("doc_id").cast("long"), "lang", "text"), measure,
                     ", ".join(["doc_id long", *[f"{n} long" for n in names]]))


def _lines(words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash, has a word) of every line."""
    data, bounds = words.data, words.text_start
    filled = np.flatnonzero(np.diff(bounds))
    starts = np.union1d(bounds[:-1][filled], np.flatnonzero(data == 10) + 1)
    starts = starts[starts < len(data)]
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return none, none.astype(np.uint64), none.astype(bool)
    ends = np.append(starts[1:], len(data))
    text = np.searchsorted(bounds, starts, side="right") - 1
    content = data.tobytes()
    hashes = np.fromiter((hash_line(content[a:b]) for a, b in zip(starts.tolist(), ends.tolist())),
                         dtype=np.uint64, count=len(starts))
    n_words = np.searchsorted(words.start, ends) - np.searchsorted(words.start, starts)
    return text, hashes, n_words > 0


def hash_line(line: bytes) -> int:
    """A 64-bit hash of a line without its line feed; only compared within one task."""
    return hash(line.removesuffix(b"\n")) & 0xFFFFFFFFFFFFFFFF


def _vote(bad: Column, good: Column | None = None) -> Column:
    vote = F.when(bad, BAD)
    return (vote if good is None else vote.when(good, GOOD)).otherwise(ABSTAIN)


def quality_votes() -> dict[str, Column]:
    """The rules, each a vote from a document's measures.

    Only running prose speaks for a text, by its function words and by sentences of usual
    length without stray symbols; the other rules know a fault when they see it and abstain otherwise, since most
    texts lack most faults. Rules about words abstain where the language has no list.
    """
    words = F.greatest("n_words", F.lit(1))
    prose = F.col("n_function_words") / words
    distinct = F.col("n_distinct") / words
    listed = F.col("has_list") == 1
    symbols = F.col("n_symbols") > 0.1 * words
    sentence = F.col("word_chars") / F.greatest("n_sentences", F.lit(1))
    return {
        "function_words": _vote(listed & (prose < 0.03), listed & (prose > 0.06)),
        "sentences": _vote(F.lit(False), (F.col("n_sentences") > 0) & sentence.between(15, 300) & ~symbols),
        "vocabulary": _vote(distinct < 0.3),
        "word_length": _vote(listed & ~(F.col("word_chars") / words).between(3, 10)),
        "symbols": _vote(symbols),
        "repeated_lines": _vote(F.col("n_dup_lines") > 0.3 * F.col("n_lines")),
        "repeated_phrases": _vote(F.col("n_repeat_words") > 0.3 * words),
        "capitals": _vote(F.col("n_capitals") > 0.3 * F.col("word_chars")),
        "exclamations": _vote(F.col("n_exclamations") > 0.1 * words),
    }


def fit_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote combinations and how many documents have each.

    Returns each combination's probability of good and each rule's accuracy.
    Abstaining says nothing. Rules start as right four times in five; that
    belief weighs as much as ten votes, and no rule counts as worse than chance.
    """
    said_good, said_bad = votes == GOOD, votes == BAD
    accuracy, share = np.full(votes.shape[1], 0.8), 0.5
    for _ in range(rounds):
        trust = np.log(accuracy / (1 - accuracy))
        log_odds = np.log(share / (1 - share)) + said_good @ trust - said_bad @ trust
        good = 1 / (1 + np.exp(-log_odds))
        right = (said_good * good[:, None] + said_bad * (1 - good)[:, None]).T @ counts
        accuracy = np.clip((right + 8) / ((said_good | said_bad).T @ counts + 10), 0.5, 0.999)
        share = (good @ counts + 1) / (counts.sum() + 2)
    return good, accuracy


def judge_quality(docs: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Every document's measures and votes, with ``p_good``, its probability of being good."""
    rules = rules or quality_votes()
    voted = stored(text_measures(docs).withColumns({f"vote_{name}": vote for name, vote in rules.items()}), "votes")
    names = [f"vote_{name}" for name in rules]
    found = voted.groupBy(*names).count().collect()
    if not found:
        return voted.withColumn("p_good", F.lit(0.0))
    votes, counts = np.array([r[:-1] for r in found]), np.array([r[-1] for r in found], dtype=float)
    good, _ = fit_votes(votes, counts)
    table = docs.sparkSession.createDataFrame(
        [(*map(int, v), float(p)) for v, p in zip(votes, good)], ", ".join([*[f"{n} int" for n in names], "p_good double"]))
    return voted.join(F.broadcast(table), names)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Base measures of all documents and whether each stays: long enough, not repetitive, probably good."""
    judged = judge_quality(read_text_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("p_good") >= 0.5)).alias("kept"), "p_good")
