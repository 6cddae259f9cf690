"""Words cut for the sake of earlier documents, against a comparison of all windows."""

import hashlib
import random

import numpy as np
import pyarrow as pa

from imgtune.llm import recompression
from imgtune.llm.words import split_words


def kept_words(rows, least=50):
    """(doc_id, n_words, n_removed, digest of the words that stay)."""
    first = {}
    for doc_id, text in rows:
        w = (text or "").encode().split()
        for i in range(len(w) - least + 1) if doc_id is not None else ():
            window = tuple(w[i:i + least])
            first[window] = min(doc_id, first.get(window, doc_id))
    for doc_id, text in rows:
        w = (text or "").encode().split()
        gone = set()
        for i in range(len(w) - least + 1) if doc_id is not None else ():
            if first[tuple(w[i:i + least])] < doc_id:
                gone.update(range(i, i + least))
        left = b" ".join(x for i, x in enumerate(w) if i not in gone)
        yield doc_id, len(w), len(gone), hashlib.sha256(left).hexdigest(), left.decode()


def invented():
    """Made-up texts: passages of 45 to 130 words in new surroundings, runs and alternating words of many lengths."""
    rng = random.Random(8)

    def some(n):
        return [f"w{rng.randrange(3000)}" for _ in range(n)]

    passages = [some(n) for n in (45, 49, 50, 51, 60, 75, 130)]
    texts = [some(rng.randrange(30)) + rng.choice(passages)[rng.randrange(3):] + some(rng.randrange(60)) for _ in range(150)]
    texts += [["na"] * n for n in (49, 50, 51, 700, 900)] + [["a", "b"] * n + some(5) for n in (24, 25, 26, 300, 333)]
    texts += [some(30) + passages[4] + some(3) + passages[4] + passages[5], passages[6], passages[6], passages[1]]
    return [(i * 7 % 1009, " ".join(t)) for i, t in enumerate(texts)]


def test_repeats_are_cut(spark, rows, no_docs, scratch):
    odd = [(None, invented()[0][1]), (None, rows[0][1]), (3000, rows[0][1]), (3000, rows[0][1]), (3000, rows[1][1] + " x " + rows[2][1]), (-5, rows[0][1][9:])]
    given = [(d + 2000, t) for d, t, *_ in rows] + invented() + odd
    table = spark.createDataFrame(given, "doc_id long, text string").repartition(5)
    table.write.parquet(f"{scratch}/documents.parquet")
    want = list(kept_words(given))
    found = [tuple(r) for r in recompression.repeat_report(spark, scratch).collect()]
    assert sorted(found, key=repr) == sorted((r[:4] for r in want), key=repr)
    assert 50 < sum(0 < r[2] < r[1] for r in want) and sum(r[2] == r[1] > 0 for r in want) > 3
    left = recompression.remove_repeats(table.selectExpr("doc_id", "text", "'x' as digest", "'y' as row"))
    assert left.columns == ["doc_id", "text", "digest", "row"]
    assert sorted(((r["doc_id"], " ".join(r["text"].split()) if r["text"] else "") for r in left.collect()), key=repr) == sorted(
        ((r[0], " ".join(r[4].split())) for r in want), key=repr)
    assert recompression.remove_repeats(no_docs).count() == 0


def test_equal_windows_have_equal_anchors():
    texts = [t for _, t in invented()]
    words = split_words(pa.array(texts, pa.large_string()), fold=False)
    seen = {}
    split = [w for t in texts for w in t.split()]
    for window, name, at in zip(*(x.tolist() for x in recompression.anchors(words))):
        anchor = name, at - window
        assert seen.setdefault(tuple(split[window:window + 50]), anchor) == anchor
    assert len(seen) > 1000 and len({name for name, _ in seen.values()}) < len(seen) / 4
    assert all(len(x) == 0 for x in recompression.anchors(split_words(pa.array(["a b"], pa.large_string()))))
    assert np.diff(recompression.anchors(words)[0]).min() >= 1
