"""Token alignment, compared with whole texts encoded and aligned one by one."""

import os
from collections import Counter

import pytest

from staylake.llm import token_align

TEXTS = [
    None, "", " ", "  ", "a", "a ", " a", "a b c", "a  b   c", "\n", "a\nb \n c", "\t x", "x▁y", "don't <|endoftext|> stop </s> now",
    "日本語 テキスト。", "é ü z", "\U0010ffff a b", "\r\n a", "   lots    of   space   ", "foo.\n\nBar", "1234 5678,9", "🎉 x🎉🎉",
    "a\x85 b", "a b c", "a b c", "unbelievable " * 3000, "x" * 5000,
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def pair(files):
    return token_align.Pair(*files)


def plain(text, pair):
    """Ids of both sides, groups as text and links of one whole text."""
    if not text:
        return [], [], "", []
    pair.a.tokenizer.encode_special_tokens = True
    a, b = pair.a.tokenizer.encode(f" {text}", add_special_tokens=False).ids, pair.b.encode(text)
    spans = []
    for ids, names in ((a, pair.bytes_a), (b, pair.bytes_b)):
        if b"".join(names[i] for i in ids) != f" {text}".encode():
            return [], [], "", []
        ends = [0]
        for i in ids:
            ends.append(ends[-1] + len(names[i]))
        spans.append(list(zip(ids, ends, ends[1:])))
    cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
    inside = lambda side, x, y: ",".join(str(i) for i, s, _ in side if x <= s < y)
    groups = ";".join(f"{inside(spans[0], x, y)}|{inside(spans[1], x, y)}" for x, y in zip([0, *cuts], cuts)) \
        if len(text) < 1000 else None
    links, k = [], 0
    for i, s, e in spans[0]:
        while spans[1][k][2] <= s:
            k += 1
        m = k
        while m < len(b) and spans[1][m][1] < e:
            links.append((i, spans[1][m][0]))
            m += 1
    return a, b, groups, links


def test_alignment_and_counts(spark, files, pair):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "id int, text string, slice string").repartition(3)
    got = {r.id: r for r in token_align.counted(token_align.aligned(docs, *files)).collect()}
    want = [plain(t, pair) for t in TEXTS]
    count = Counter(link for *_, links in want for link in links)
    top = {}
    for (_, b), n in count.items():
        top[b] = max(top.get(b, 0), n)
    assert len(got) == len(TEXTS)
    for i, (a, b, groups, links) in enumerate(want):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_links) == (len(a), len(b), len(links)), TEXTS[i]
        assert r.groups == groups or groups is None
        assert r.n_groups == (r.groups.count(";") + 1 if r.groups else 0)
        assert r.count_sum == sum(count[x] for x in links)
        assert r.n_best == sum(count[x] == top[x[1]] for x in links)


def test_empty_table(spark, files):
    docs = spark.createDataFrame([], "id int, text string")
    assert token_align.counted(token_align.aligned(docs, *files)).collect() == []


def test_pieces_are_forgotten_by_size(files):
    import pyarrow as pa

    small, large = token_align.Pair(*files, remember=10_000), token_align.Pair(*files)
    for start in range(0, 300, 50):
        texts = pa.array([f"word{i} and {'z' * i}" for i in range(start, start + 50)])
        assert [x.to_pylist() for x in token_align.align(texts, small)] == [x.to_pylist() for x in token_align.align(texts, large)]
    assert len(small.number) < len(large.number)
