import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, node string, part int, size string, target string"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: plain, copied, edited, repetitive, very long, empty, null, with odd characters."""
    rng = random.Random(5)
    plain = [prose(rng, n) for n in (3, 5, 40, 80, 120, 200, 400)]
    passage = prose(rng, 50)
    edited = plain[5].split()
    edited[100] = "changed"
    return [
        *plain, plain[4], plain[4].upper(), " ".join(edited), f"{plain[3]} {passage}", f"{passage}\n{plain[2]}", "", None, "   \n", "no " * 60,
        prose(rng, 30_000), "ünï\x1cçødé 　 'll 42 \U0001f600", f"{plain[6]} again {plain[6]}",
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with odd ids: one missing, one used for two texts, one row twice; and columns that clash with inner names."""
    rows = [(i, t, "en", ("b", "a", None)[i % 3], 1, "x", 1, "s", "t") for i, t in enumerate(texts)]
    rows += [rows[5], (3, "another text under a used id", "en", "a", 1, "x", 1, "s", "t"), (None, texts[4], None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
