import random

import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from a list of texts, numbered from 0, with extra columns whose names operators use themselves."""
    def make(texts):
        rows = [(i, t, "en", f"site{i % 2}", 1, "x", 2, 3) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id int, content string, n_words int, part int")
    return make


@pytest.fixture
def prose():
    """Invented words, the same for every run of a test."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(3000)]

    def text(n):
        return " ".join(rng.choice(words) for _ in range(n))
    return text
