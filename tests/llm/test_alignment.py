"""Token groups of two tokenizers against the libraries and a walk over both token lists."""

import hashlib
from collections import Counter

import numpy as np
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from imgtune.llm import alignment
from imgtune.llm.bpe import byte_symbols
from imgtune.session import stored

FILES = alignment.read_tokenizers()
PAIR = alignment.TokenizerPair(*FILES)
BYTE_LEVEL = Tokenizer.from_str(FILES[0])
BYTE_LEVEL.encode_special_tokens = True
PIECES = sentencepiece.SentencePieceProcessor(model_proto=FILES[1])
BYTE_OF = {s: b for b, s in enumerate(byte_symbols())}


def tokens(text):
    """(id, bytes) of both tokenizers; none if they don't give the text back."""
    if not text:
        return [], []
    a = [(i, bytes(BYTE_OF[c] for c in BYTE_LEVEL.id_to_token(i))) for i in BYTE_LEVEL.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in PIECES.encode(text):
        piece = PIECES.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if PIECES.is_byte(i) else piece.replace("▁", " ").encode()))
    want = b" " + text.encode()
    return (a, b) if b"".join(x for _, x in a) == want == b"".join(x for _, x in b) else ([], [])


def walk(a, b):
    """Groups and links, token by token."""
    groups, links, i, j, end_a, end_b = [([], [])], [], 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if end_a <= end_b and i < len(a):
            low, end_a, i = end_a, end_a + len(a[i][1]), i + 1
            groups[-1][0].append(a[i - 1][0])
        else:
            low, end_b, j = end_b, end_b + len(b[j][1]), j + 1
            groups[-1][1].append(b[j - 1][0])
        if end_a == end_b:
            groups.append(([], []))
    at_a = np.cumsum([0] + [len(x) for _, x in a])
    at_b = np.cumsum([0] + [len(x) for _, x in b])
    for i in range(len(a)):
        j = int(np.searchsorted(at_b, at_a[i], side="right")) - 1
        while j < len(b) and at_b[j] < at_a[i + 1]:
            links.append((a[i][0], b[j][0]))
            j += 1
    return groups[:-1], links


def report_by_hand(rows):
    found = [(d, *tokens(t)) for d, t in rows]
    walked = [walk(a, b) for _, a, b in found]
    counts = Counter(link for _, links in walked for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    for (doc_id, a, b), (groups, links) in zip(found, walked):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (doc_id, len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links),
               sum(counts[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_documents_are_aligned(spark, rows, no_docs, scratch, monkeypatch):
    # Made-up texts: special tokens spelled out, characters in several tokens, and one that the pieces don't give back.
    odd = [(None, "no id"), (3, "same id"), (3, "same id"), (5, "<|endoftext|> <s></s><unk> <0x41>"), (6, "a▁b"),
           (7, "漢字🙂é\x00\r\n\t  x   "), (8, " " * 3000), (9, "ab" * 20_000)]
    given_rows = [(d, t) for d, t, *_ in rows] + odd
    spark.createDataFrame(given_rows, "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    want = sorted(report_by_hand(given_rows), key=repr)
    assert sum(r[4] > 0 for r in want) > 20
    assert sorted(map(tuple, alignment.alignment_report(spark, scratch).collect()), key=repr) == want
    monkeypatch.setattr(alignment, "BLOCK_GROUPS", 50)
    aligned = stored(alignment.align_tokens(spark.read.parquet(f"{scratch}/documents.parquet"), *FILES), "test")
    found = alignment.link_support(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    assert sorted((tuple(r) for r in found.collect()), key=repr) == sorted((r[:7] for r in want), key=repr)
    assert alignment.link_support(stored(alignment.align_tokens(no_docs, *FILES), "test")).count() == 0


assigned = st.characters(exclude_categories=("Cn", "Cs"))


@settings(max_examples=300, deadline=None)
@given(st.text(assigned) | st.text("ab 'sé\n▁<|endoftext|>漢"))
def test_tokens_equal_the_libraries(text):
    a, b = PAIR.encode([text])
    want_a, want_b = tokens(text)
    assert (a[0], b[0]) == ([i for i, _ in want_a], [i for i, _ in want_b])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 60), max_size=40), st.lists(st.integers(1, 60), max_size=40))
def test_pointers_reach_the_end_of_their_group(cuts_a, cuts_b):
    a, b = (np.array(sorted({*cuts, 61}), dtype=np.int64) for cuts in (cuts_a, cuts_b))
    shared = np.intersect1d(a, b)
    group_a, group_b = alignment.group_ends(a, b)
    assert b[group_a].tolist() == shared[np.searchsorted(shared, a)].tolist()
    assert b[group_b].tolist() == shared[np.searchsorted(shared, b)].tolist()
