"""Token counts and packing against the tokenizer library run on whole texts."""

import os
import random
import zlib

import numpy as np
import pytest

from staylake.llm import arrow_text, packing
from staylake.llm.token_counts import with_token_counts

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Invented texts with awkward white space, marks and special strings.
ODD = ["", None, " ", "\n\n", "a", "it's  fine", "tab\t\tand  spaces   here \n next", " lead", "trail ",
       "<|endoftext|>", "x <|endoftext|> y<|endoftext|>", "em  space", "nb\xa0 \xa0x", "\x1c!\x1d?",
       "é ́a", "ΣΑΣ ΟΔΟΣ", "日本語。テキスト", "🙂🙂 ok", "mark\U0010ffff in  text \U0010ffff",
       "a" * 5000, "123456 abc123", "don't WE'LL", "a\r\n b\r\n", " x 　 y"]


def odd_texts():
    rng = random.Random(7)
    signs = ["a", "Zb", " ", "  ", "\n", "\t", ".", "!", "'s", "12", "é", " ", "\xa0", "<|endoftext|>", "_", "ß"]
    return ODD + ["".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(300)]


def library(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def frame(spark):
    rows = [(i, t, "own") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


def test_counts_equal_whole_text_encoding(frame):
    tokenizer = library(BYTE_BPE)
    for r in with_token_counts(frame, BYTE_BPE, limit=10).collect():
        want = len(tokenizer.encode(r.text or "", add_special_tokens=False))
        assert (r.n_tokens, r.over_limit) == (want, want > 10), repr(r.text)
        assert r.n_bytes == len((r.text or "").encode())


def test_counts_with_sentencepiece(frame):
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_file=PIECE_BPE)
    for r in with_token_counts(frame, PIECE_BPE).collect():
        assert r.n_tokens == len(sp.encode(r.text or ""))


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert with_token_counts(none, BYTE_BPE).collect() == []
    assert packing.pack(none, WORD_BPE).collect() == []


@pytest.mark.parametrize("width", [64, 4096])
def test_packing_keeps_every_token_once(frame, width):
    tokenizer = library(WORD_BPE)
    pieces = packing.pack(frame, WORD_BPE, width=width, stride=min(64, width)).collect()
    by_doc, by_seq = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_seq.setdefault(p.sequence_id, []).append(p)
    for doc_id, text in enumerate(odd_texts()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted(by_doc[doc_id], key=lambda p: p.start)
        got = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert got == ids, repr(text)
        assert [p.start for p in own] == np.cumsum([0, *(len(p.ids) // 4 for p in own[:-1])]).tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in by_seq.values():
        own.sort(key=lambda p: p.offset)
        ends = np.cumsum([len(p.ids) // 4 for p in own])
        assert [p.offset for p in own] == [0, *ends[:-1].tolist()]
        assert ends[-1] <= width


@pytest.mark.parametrize("file", [BYTE_BPE, WORD_BPE])
def test_words_with_end_marks_are_encoded_once(file, monkeypatch):
    stems = ["word", "Wörd", "don't", "3", "a)", "e\u0301", "語", " next", "<|endoftext|>", ""]
    words = [w + m for w in stems for m in ("", ".", ",", "...", '."', "?!", ".)", ";:", "'s.")]
    encoder, encoded = arrow_text.PieceEncoder(file, True, remember=20_000), []
    encode, tokenizer = encoder._encode, library(file)
    monkeypatch.setattr(encoder, "_encode", lambda batch: (encoded.extend(batch), encode(batch)))
    for some in (words[:40], words, words[:50], words):
        for word, ids in zip(some, encoder.values(some)):
            want = tokenizer.encode([word], is_pretokenized=True, add_special_tokens=False).ids
            assert np.frombuffer(ids, "<u4").tolist() == want, word
    assert encoded.count("word") == 1 and "word," not in encoded


def test_best_cuts_equal_brute_force():
    rng = random.Random(3)

    def cost(cuts, at, penalty, width):
        place = dict(zip(at, penalty))
        return sum(width - (b - a) + place[b] for a, b in zip(cuts, cuts[1:]))

    def least(at, penalty, width):
        best = {0: 0.0}
        for j in range(1, len(at)):
            best[j] = min(best[i] + width - (at[j] - at[i]) + penalty[j]
                          for i in range(j) if at[j] - at[i] <= width)
        return best[len(at) - 1]

    for _ in range(200):
        at = np.cumsum([0, *(rng.randint(1, 8) for _ in range(30))]).tolist()
        penalty = [0.0, *(rng.choice([0.0, 3.0, 9.0]) for _ in at[1:])]
        cuts = packing.best_cuts(at, penalty, 20)
        assert cuts[0] == 0 and cuts[-1] == at[-1]
        assert max(b - a for a, b in zip(cuts, cuts[1:])) <= 20
        assert cost(cuts, at, penalty, 20) == pytest.approx(least(at, penalty, 20))


def test_little_padding(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    sizes = {}
    for p in packing.pack(docs, WORD_BPE).collect():
        sizes[p.sequence_id] = sizes.get(p.sequence_id, 0) + len(p.ids) // 4
        assert zlib.crc32(p.ids) >= 0
    padding = sum(0 if n & (n - 1) == 0 else 4096 - n for n in sizes.values())
    assert padding < 0.01 * sum(sizes.values())
