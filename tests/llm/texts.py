"""Small texts made up for these tests, and how the jobs see them as tables."""

import random

WORDS = "river stone lantern quiet ember willow marble copper thunder velvet harbor meadow".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) for _ in range(words))


def table(spark, texts, **more):
    """Rows doc_id, text and columns whose names the jobs use themselves."""
    rows = [(None if k == 1 else k, t, "kept", 0.5) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, name string, score double")


ODD = [None, "", "   ", "word", "A word", "é" * 3000, "x " * 4000, "same text", "same text"]
