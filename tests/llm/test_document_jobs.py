"""The jobs over a documents table, column by column, against plain Python."""

import hashlib
import random
import re
from collections import Counter

import pytest

from blotter.llm.licenses import PHRASES, document_licenses
from blotter.llm.near_duplicates import document_groups
from blotter.llm.personal_data import document_personal_data
from blotter.llm.repeated_strings import LENGTH, documents_without_repeats
from tests.llm.texts import ODD, prose

# Addresses and numbers made up for this test; some are valid, others nearly so.
PIECES = [
    "a.b@c.de", "@", "x_1%@y-z.co.uk", "10.0.0.255", "1.2.3.4.5", "256.1.1.1", "4111111111111111", "4111 1111-1111 1111", "411111111111",
    "+1 (980) 555-0100", "+49", "(30)", "0", "7", "12", "-", ".", " ", " ", " ", "é", "😀", "+", "cc by", "CC-BY", "all rights reserved",
]


def _texts() -> list[str | None]:
    rng = random.Random(11)
    mixed = ["".join(rng.choice(PIECES) for _ in range(rng.randrange(60))) for _ in range(150)]
    base = prose(5, 200)
    near = [base, base + " and more", "new " + base.upper(), prose(6, 200), base[:700] + prose(7, 40)]
    return [*mixed, *near, *ODD]


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    """Folder of a documents table, and its texts by doc_id."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {3 * k + 1: text for k, text in enumerate(_texts())}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    return folder, texts


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(x) <= 255 for x in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 12 <= len(_digits(t)) <= 19 and _luhn(_digits(t))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(_digits(t)) <= 15),
}


def test_personal_data(spark, documents):
    folder, texts = documents
    rows = {r.doc_id: r for r in document_personal_data(spark, folder).collect()}
    assert set(rows) == set(texts)
    met = Counter()
    for doc_id, text in texts.items():
        found = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for order, (kind, (pattern, valid)) in enumerate(KINDS.items()) for m in re.finditer(pattern, text or "") if valid(m[0])
        ]
        names = [name for *_, name in sorted(found)]
        counts = Counter(name.split(":")[0] for name in names)
        met += counts
        row = rows[doc_id]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [counts[kind] for kind in KINDS], text
        assert row.base_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest(), text
        assert set(names) <= set(row.spans.split(","))
    assert min(met[kind] for kind in KINDS) > 10


def test_repeated_strings(spark, documents):
    folder, texts = documents
    data = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    seen = Counter(d[p : p + LENGTH] for d in data.values() for p in range(len(d) - LENGTH + 1))
    rows = {r.doc_id: r for r in documents_without_repeats(spark, folder).collect()}
    assert set(rows) == set(data)
    for doc_id, d in data.items():
        gone = bytearray(len(d))
        for p in range(len(d) - LENGTH + 1):
            if seen[d[p : p + LENGTH]] > 1:
                gone[p : p + LENGTH] = b"\x01" * LENGTH
        kept = bytes(x for x, g in zip(d, gone) if not g)
        row = rows[doc_id]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(d), sum(gone), len(re.findall(b"\x01+", bytes(gone))))
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_near_duplicates(spark, documents):
    folder, texts = documents
    sets = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = set(zip(words, words[1:])) or ({tuple(words)} if words else set())
    group = {doc_id: doc_id for doc_id in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    rows = document_groups(spark, folder).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        k: (len(sets[k]), group[k], group[k] == k) for k in sets
    }
    assert len(set(group.values())) < len(group)


def test_license_phrases(spark, documents):
    folder, texts = documents
    rows = {r.doc_id: r for r in document_licenses(spark, folder).collect()}
    assert set(rows) == set(texts)
    for doc_id, text in texts.items():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [
            (at, label) for label, phrase in PHRASES.items() for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        starts, row = [at for at, _ in places], rows[doc_id]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
