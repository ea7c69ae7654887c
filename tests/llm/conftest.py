import re

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes documents of texts, with ids from 0 and columns whose names the operators use too."""
    def make(texts):
        rows = [(i, t, "en", i % 3, None, float(i)) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, row int, kept string, score double")
    return make


@pytest.fixture(scope="session")
def lower():
    """Lower-case A-Z only."""
    return lambda text: re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: prose, copies, near copies, empty, blank, tiny, repetitive and very long ones."""
    import random
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "été", "ñu", "se", "Ra"]) for _ in range(rng.randint(1, 3)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 150))) for _ in range(40)]
    for i in range(12):  # copies with a few words changed
        words = texts[i].split()
        for _ in range(1 + len(words) // 40):
            words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words))
    texts += [texts[3], texts[3], texts[5] + "\n" + texts[7], None, "", " \t\n", "a", "A", "é", "ab " * 300, "x" * 400, "x" * 60]
    texts.append(" ".join(word() for _ in range(30_000)) + texts[8])
    return texts
