"""Phrases against plain counting."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blotter.llm import phrases
from blotter.llm.phrases import mine_phrases
from blotter.llm.textbytes import shorter
from tests.llm.texts import ODD


def plain_phrases(rows, least, listed):
    counts, words = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            own.update(tuple(w[i : i + m]) for m in range(1, 5) for i in range(len(w) - m + 1))
    found = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in candidates.items():
            for m in range(2, len(p)):
                for i in range(len(p) - m + 1):
                    longer[p[i : i + m]] = max(longer[p[i : i + m]], a)
        scored = []
        for p, a in candidates.items():
            if 100 * longer[p] < 80 * a:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:listed], 1):
            found.add((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return found


@pytest.mark.parametrize("wide, listed", [(10_000, 2000), (2, 25)])
def test_phrases_match_plain_counting(spark, monkeypatch, wide, listed):
    monkeypatch.setattr(phrases, "SUFFIXES_PER_LEAD", wide)
    rng = random.Random(3)
    vocabulary = ["ab", "Éa", "c", "d%", "e", "f\x1c", "G", "hh"]
    rows = []
    for k in range(300):
        words = [rng.choice(vocabulary) + rng.choice(["", "", "", ",", ".\n", "!"]) for _ in range(rng.randrange(40))]
        words += ["in", "the", "Long", "run"] * rng.randrange(3)
        rows.append((rng.choice([" ", "  ", "\t"]).join(words), rng.choice(["en", "en", "fr", None])))
    rows += [(t, "xx") for t in ODD] + [("one two " * 50, "en")] * 20
    texts = spark.createDataFrame(rows, "text string, lang string").withColumns({"n": F.lit("kept"), "word": F.create_map(F.lit(1), F.lit(2))})
    found = mine_phrases(texts.repartition(6), 5, listed)
    assert Counter(map(tuple, found.collect())) == Counter(plain_phrases(rows, 5, listed))


def test_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_long_texts_are_cut_at_breaks_only():
    ends = np.zeros(256, bool)
    ends[ord(".")] = True
    text = "ab cd. " * 10 + "é" * 60 + ". ef"
    parts = [part[0].as_py() for part in shorter(pa.array([text]), ends, 30)]
    assert "".join(parts) == text and len(parts) > 3
    assert all(part.endswith(".") for part in parts[:-1])
