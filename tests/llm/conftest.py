"""Small invented documents, with the odd rows that real tables hold."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, kept string, size string, row string"


def invented_documents() -> list[tuple]:
    """Made-up prose with copies, near copies, a shared passage, and null, empty and very long texts."""
    rng = random.Random(4)
    english = "the of and to in that was his with for had on are but from they which one you all her would there".split()
    german = "der die und den von zu mit sich des auf ist im dem nicht ein eine als auch es an werden aus er hat".split()

    def prose(words, n):
        return " ".join(rng.choice(words) + rng.choice(["", "", "s", "en", "er", "ly"]) for _ in range(n))

    texts = [(prose(english, 120), "en") for _ in range(12)] + [(prose(german, 90), "de") for _ in range(8)]
    passage = prose(english, 60)
    texts += [(prose(english, 20) + " " + passage + " " + prose(english, 25), "en") for _ in range(3)]
    near = texts[0][0].split()
    texts += [(" ".join(near[:i] + ["changed"] + near[i + 1:]), "en") for i in (5, 50, 100)]
    texts += [(texts[1][0].replace(" ", "\n\t "), "en"), (texts[1][0], None), (prose(german, 20_000), "de")]
    texts += [(None, None), ("", "en"), (" \n ", None), ("one", "en"), ("two words", "en"), ("123 ...", None)]
    return [(i * 3 % 101, text, lang, None if i % 7 == 6 else f"s{i % 3}", "x", "y", "z")
            for i, (text, lang) in enumerate(texts)]


@pytest.fixture(scope="session")
def rows():
    return invented_documents()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
