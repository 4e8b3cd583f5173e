"""Near-duplicate groups against brute force over all pairs."""

import random

import pytest

from staylake.llm import near_dups
from staylake.llm.components import components

ROWS = "doc_id long, text string, kept string"


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, percent):
    sets = {i: shingle_set(t, size) for i, t, _ in rows}
    least = {i: i for i in sets}

    def root(i):
        while least[i] != i:
            i = least[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[b]:
                x, y = sorted((root(a), root(b)))
                least[y] = x
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def made_up_rows():
    """Invented texts: groups of edited copies, chains of edits, exact copies and odd ones."""
    rng = random.Random(5)
    vocab = [f"w{i}" for i in range(400)]
    texts = [None, "", "  \n", "one", "ONE", "two words", "é é é é é", "\x1c a b"]
    for _ in range(12):
        base = rng.choices(vocab, k=rng.randint(30, 200))
        for _ in range(rng.randint(1, 12)):
            edit = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                edit[rng.randrange(len(edit))] = rng.choice(vocab)
            texts.append(" ".join(edit))
            if rng.random() < 0.5:
                base = edit
    texts += texts[10:20]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i * 3 + 1, texts[k], "own") for i, k in enumerate(order)]


def test_groups_equal_brute_force(spark):
    rows = made_up_rows()
    found = near_dups.near_duplicates(spark.createDataFrame(rows, ROWS).repartition(3), size=4)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()}
    assert got == brute_force(rows, 4, 80)


@pytest.mark.parametrize("name,most", [("CELL", 3), ("CELL_BYTES", 900)])
def test_members_left_apart_are_compared_in_cells(spark, monkeypatch, name, most):
    monkeypatch.setattr(near_dups, name, most)
    monkeypatch.setattr(near_dups, "ORDERS", (0,))
    rows = made_up_rows()
    found = near_dups.near_duplicates(spark.createDataFrame(rows, ROWS), size=4)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()} == brute_force(rows, 4, 80)


def test_rows_without_key_and_repeated_rows(spark):
    rows = [(None, "a b c d e f", ""), (7, "a b c d e f", ""), (7, "a b c d e f", ""), (9, "a b c d e f", "")]
    got = sorted(near_dups.near_duplicates(spark.createDataFrame(rows, ROWS)).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in got if r.doc_id] == [(7, 7, True), (7, 7, True), (9, 7, False)]
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]
    assert near_dups.near_duplicates(spark.createDataFrame([], ROWS)).collect() == []


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(10, 200)] + [(1, 5), (5, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(10, 201), 10), 1: 1, 3: 1, 5: 1}
