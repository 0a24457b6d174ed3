"""Repeated strings, near duplicates, benchmark passages, licenses and personal data against plain Python."""

import re
from collections import Counter

import pytest

from blotter.llm.decontamination import find_benchmark_passages
from blotter.llm.licenses import PHRASES, license_texts, scan_licenses
from blotter.llm.near_duplicates import near_duplicate_groups
from blotter.llm.personal_data import find_personal_data, mask_personal_data
from blotter.llm.repeated_strings import LENGTH, remove_repeated_strings
from tests.llm.texts import ODD, prose, table


def test_every_occurrence_of_a_long_repeated_string_goes(spark):
    shared = prose(1, 45)
    texts = [prose(k, 30) + shared[k : 260 + k] + prose(k + 50, 20) for k in range(2, 12)]
    texts += ["a" * 700, "b" * LENGTH, "c" * (LENGTH + 1), shared, shared, *ODD]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[p : p + LENGTH] for d in data for p in range(len(d) - LENGTH + 1))
    wanted = []
    for d in data:
        gone = bytearray(len(d))
        for p in range(len(d) - LENGTH + 1):
            if seen[d[p : p + LENGTH]] > 1:
                gone[p : p + LENGTH] = b"\x01" * LENGTH
        runs = len(re.findall(b"\x01+", bytes(gone)))
        wanted.append((len(d), runs, bytes(x for x, g in zip(d, gone) if not g)))
    rows = remove_repeated_strings(table(spark, texts)).collect()
    assert Counter((r.n_bytes, r.n_spans, bytes(r.kept)) for r in rows) == Counter(wanted)
    assert {r.name for r in rows} == {"kept"}


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_are_linked_through_others(spark, words):
    base = prose(3, 300).split()
    chain = [" ".join([*base[:k], *prose(k, 12).split(), *base[k + 12 :]]) for k in (20, 60, 100, 140, 180)]
    texts = [*chain, prose(90, 300), chain[0].upper(), *ODD]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append(set(zip(*[w[k:] for k in range(words)])) or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and 100 * len(one & other) >= 80 * len(one | other):
                    group[a] = group[b] = min(group[a], group[b])
    documents = table(spark, texts).selectExpr("coalesce(doc_id, 1) id", "text")
    rows = near_duplicate_groups(documents, words).collect()
    found = {r.id: r for r in rows}
    assert [found[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    for a in range(len(texts)):
        for b in range(len(texts)):
            if sets[a] and sets[b]:
                assert (found[a].group == found[b].group) == (group[a] == group[b]), (a, b)
        assert (found[a].group is None) == (not sets[a])


def test_benchmark_items_are_found_with_replaced_words(spark):
    item = prose(7, 40)
    changed = item.split()
    changed[9], changed[25] = "other", "words"
    texts = [prose(8, 60) + " " + item, " ".join(changed).upper() + ", " + prose(9, 50), prose(10, 200), *ODD]
    items = spark.createDataFrame([(5, item), (6, None), (7, ""), (8, "short item here")], "item_id long, text string")
    rows = find_benchmark_passages(table(spark, [*texts, "a Short item, here!"]), items).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(0, 5), (None, 5), (len(texts), 8)}
    assert next(r for r in rows if r.doc_id == 0).share == 1.0
    assert next(r for r in rows if r.doc_id == 0).first_word == 60


def test_benchmark_items_are_found_with_scattered_replacements(spark):
    words = [f"w{k}" for k in range(100)]
    changes = {8: [3], 16: [2, 6, 9, 13], 20: [1, 5, 9, 13, 17]}
    items = [(n, " ".join(words[:n])) for n in changes]
    texts = [prose(n, 30) + " " + " ".join("new" if k in gone else words[k] for k in range(n)) for n, gone in changes.items()]
    texts = spark.createDataFrame(list(zip(changes, texts)), "id long, text string")
    for n, text in items:
        item = spark.createDataFrame([(n, text)], "item_id long, text string")
        found = {r.id: r for r in find_benchmark_passages(texts, item).collect()}
        assert found[n].share == 1 - len(changes[n]) / n
        assert (found[n].first_word, found[n].last_word) == (30, 29 + n)


def test_long_passages_of_longer_benchmark_items_are_found(spark):
    words = [f"w{k}" for k in range(300)]
    texts = [prose(1, 50) + " " + " ".join(words[90:210]), prose(2, 50) + " " + " ".join(words[90:110]), prose(3, 90)]
    texts = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    item = spark.createDataFrame([(4, " ".join(words))], "item_id long, text string")
    rows = find_benchmark_passages(texts, item).collect()
    assert [(r.id, r.share, r.first_word, r.last_word) for r in rows] == [(0, 0.4, 50, 169)]


def test_items_of_one_template_are_told_apart(spark):
    # Questions and texts made up for this test.
    question = "In the year {} a trader in the old town buys {} crates of fruit and sells half of them. How many crates are left at {} today?"
    items = [question.format(1000 + k, f"n{k}", f"place{k}") for k in range(300)]
    fresh = [prose(k, 20) + " " + question.format(5000 + k, f"m{k}", f"corner{k}") for k in range(30)]
    copies = [prose(k, 20) + " " + items[k] + " " + prose(k + 9, 20) for k in range(30)]
    changed = [c.replace("fruit", "apples").replace("trader", "merchant") for c in copies]
    texts = spark.createDataFrame(list(enumerate([*copies, *changed, *fresh])), "id long, text string")
    benchmark = spark.createDataFrame(list(enumerate([*items, "same words here", "Same words, here"])), "item_id long, text string")
    rows = find_benchmark_passages(texts, benchmark).collect()
    assert {(r.id, r.item_id) for r in rows} == {(k + more, k) for k in range(30) for more in (0, 30)}


def test_license_phrases_and_changed_statements(spark):
    texts = [
        "CC-BY, cc by!", "the General Public License; All rights reserved", "cc 4 by",
        "Licensed under the new Apache License, Version 2.0.", "released under no license", *ODD, "mit license " * 50,
        "the mit license under the",
    ]
    rows = {r.doc_id: r for r in scan_licenses(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    labels = lambda k: {p.label for p in rows[k].places}
    assert [p.first_word for p in rows[0].places] == [0, 2] and labels(0) == {"cc-by"}
    assert labels(None) == {"gpl", "reserved"} and labels(2) == set() and labels(3) == {"apache"} and labels(4) == set()
    assert labels(len(texts) - 2) == labels(len(texts) - 1) == set()
    assert rows[5].n_words == 0 and rows[5].places == [] and set(PHRASES) == {"cc-by", "gpl", "reserved"}


def test_whole_licenses_are_found_in_order_only(spark):
    licenses = [(label, text) for label, text in license_texts() if len(text.split()) > 30]
    whole = {label: text.split() for label, text in licenses}
    changed = {label: words[:20] + ["by", "Example", "Works", "Ltd"] + words[22:] for label, words in whole.items()}
    texts = [f"{prose(k, 50)} {' '.join(words)} {prose(k + 40, 50)}" for k, words in enumerate(changed.values())]
    # The same words in another order, and half a license.
    shuffled = [" ".join(words[k] for k in sorted(range(len(words)), key=lambda k: (k * 7919) % 101)) for words in whole.values()]
    halves = [" ".join(words[len(words) // 2 :]) for words in whole.values()]
    documents = spark.createDataFrame(list(enumerate([*texts, *shuffled, *halves])), "id long, text string")
    rows = scan_licenses(documents, licenses)
    found = {r.id: {p.label: p for p in r.places if not p.exact} for r in rows.collect()}
    for k, label in enumerate(changed):
        assert set(found[k]) == {label} and 0.8 < found[k][label].share < 1
    assert all(not found[k] for k in range(len(texts), len(texts) + len(shuffled)))
    assert all(not found[k] for k in range(len(texts) + len(shuffled), len(found)))


def test_license_phrases_equal_a_plain_search(spark):
    parts = ["cc", "by", "general", "public", "license", "all", "rights", "reserved", "CC-BY", "é", "x1"]
    texts = [" ".join(parts[(k * k + 3 * j * j + j * k) % len(parts)] for j in range(60)) for k in range(40)]
    texts += [" all rights reserved" * 3000, "cc by cc by"]
    wanted = {}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        wanted[k] = sorted(
            (at, label) for label, phrase in PHRASES.items() for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        )
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), [("own", "some other words")])
    assert {r.id: [(p.first_word, p.label) for p in r.places] for r in rows.collect()} == wanted


def test_personal_data_is_confirmed_and_masked(spark):
    # Addresses and numbers made up for this test.
    texts = {
        "é😀 a@b.c_d@e.fg": ["email:3:8", "email:8:15"],
        "1.2.3.4.5.6.7.8 and 999.1.1.1": ["ip:0:7", "ip:8:15"],
        "pay 4111 1111 1111 1111 or 4111 1111 1111 1112": ["card:4:23"],
        "card 4111-1111-1111-1111.": ["card:5:24"],
        "+1 (980) 555-0100": ["phone:0:17"],
        "bank GB82 WEST 1234 5698 7654 32": ["iban:5:32"],
        "order 123-45-6789": [], "ssn 123-45-6789": ["id:4:15"],
        "1" * 20000: [], "." * 3000 + "@": [], "": [],
    }
    rows = find_personal_data(table(spark, list(texts))).collect()
    found = {r.text: [f"{s.kind}:{s.start}:{s.end}" for s in r.personal_data] for r in rows}
    assert found == texts
    masked = [r.text for r in mask_personal_data(table(spark, ["to a@b.cd, +1 (980) 555-0100!", "plain", None])).collect()]
    assert masked == ["to <EMAIL>, <PHONE>!", "plain", None]


def test_empty_tables_give_empty_results(spark):
    none = table(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        remove_repeated_strings(none), near_duplicate_groups(none), find_benchmark_passages(none, items),
        scan_licenses(none), find_personal_data(none),
    ):
        assert result.count() == 0
