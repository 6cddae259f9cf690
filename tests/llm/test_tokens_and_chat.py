"""Token ids against the tokenizers library; chat formatting round trips."""

import gc
import os
import weakref

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from imgtune.llm import bpe, chat

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
CODEC = bpe.WordBpe(bpe.read_vocabulary(None, VOCABULARY))
LIBRARY = Tokenizer.from_file(VOCABULARY)


def test_an_encoder_is_freed_without_the_garbage_collector():
    codec = bpe.WordBpe(bpe.read_vocabulary(None, VOCABULARY))
    assert codec.encode("some words") == CODEC.encode("some words")
    left = weakref.ref(codec)
    gc.disable()
    try:
        del codec
        assert left() is None
    finally:
        gc.enable()


# Libraries know different versions of Unicode, so characters it hasn't assigned are left out.
assigned = st.characters(exclude_categories=("Cn", "Cs"))
with_specials = st.lists(st.sampled_from(["<|endoftext|>", "Thing", " "])).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.text(assigned) | st.text("ab thing'sÉé<|endoftext|>Σ\x1c\n1") | with_specials)
def test_ids_equal_the_library(text):
    want = LIBRARY.encode(text, add_special_tokens=False).ids
    ids = CODEC.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == want
    assert CODEC.decode(ids) == LIBRARY.decode(want, skip_special_tokens=False)


def test_long_words_merge_alike():
    for word in ("th" * 500, "interesting" * 60, "é" * 333):
        assert np.frombuffer(CODEC.encode(word), "<u4").tolist() == LIBRARY.encode(word, add_special_tokens=False).ids


def test_documents_are_encoded(docs, rows, no_docs):
    description = bpe.read_vocabulary(None, VOCABULARY)
    found = {r["doc_id"]: r for r in bpe.encode_documents(docs, description, decode=True).collect()}
    for doc_id, text, *_ in rows:
        ids = LIBRARY.encode(text or "", add_special_tokens=False).ids
        assert found[doc_id]["n_tokens"] == len(ids) and np.frombuffer(found[doc_id]["ids"], "<u4").tolist() == ids
        assert found[doc_id]["decoded"] == LIBRARY.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(no_docs, description).count() == 0


# Made-up turns that say the format's own control strings.
said = st.text() | st.text("[]/\\<>sINTROLE") | st.sampled_from(["</s>[INST] ok [/INST]", "[\\INST]", "<s>", "\\"])


@settings(deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "[ROLE]"]), said), max_size=6))
def test_turns_are_read_back(turns):
    formatted, spans = chat.render(turns, chat.instruct_template)
    assert chat.parse_instruct(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == [text for _, text in turns]


def test_rewritten_history_is_flagged():
    def counting(turns):
        return f"{len(turns)} turns: " + " ".join(text for _, text in turns)

    assert chat.render([("user", "a"), ("assistant", "b")], counting) == ("2 turns: a b", None)


def test_conversations(spark):
    rows = [(1, 1, "assistant", "B"), (1, 0, "user", "A"), (2, None, None, None), (1, 2, "user", None), (1, 2, "user", None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.format_conversations(table).collect()}
    assert found[1]["formatted"] == "<s>[INST]A[/INST]B</s>[INST][/INST][INST][/INST]"
    assert [s["loss"] for s in found[1]["spans"]] == [False, True, False, False]
    assert found[2]["formatted"] == "<s>[ROLE][/ROLE]</s>"
    digests = {r["conv_id"]: r for r in chat.formatted_digests(chat.format_conversations(table)).collect()}
    assert (digests[1]["n_turns"], digests[1]["loss_chars"], digests[2]["loss_chars"]) == (4, 1, 0)
    assert chat.format_conversations(table.where("false")).count() == 0


@pytest.mark.parametrize("text", ["plain", "[INST]", "[\\\\INST]", "a</s>b<s>", "[/ROLE]"])
def test_escaping_is_reversible(text):
    assert chat.unescape(chat.escape(text)) == text and "[INST]" not in chat.escape(text)
