"""Finds secrets in texts: fixed patterns, and a linear-chain conditional random field.

The patterns catch known forms. The field tags every word as the begin, the inside
or the outside of a secret, from the word's shape, its neighbours and the kind of
text, so it also finds values that no pattern names. It is trained on words that the
patterns label in a bounded sample of the documents at hand.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm import arrow_text
from staylake.llm.text import SPACES

# Kind, pattern, group that holds the value, least length of the value.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
TAGGED = "tagged"
# Texts without a match of this (for RE2) hold no match of the patterns.
MAY_MATCH = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA[A-Z0-9]{12}|[0-9a-f]{32}"""
WORD = re.compile(r"[^\x20\x09-\x0D]+")
EDGES = "\"'`,;:.!?()[]{}<>#*$%&|="

# Shapes of a word (for RE2); each is a feature of the word and of its neighbours.
SHAPES = (
    r"^.{8,}$", r"^.{16,}$", r"^.{24,}$", r"^.{32,}$", r"[0-9]", r"[0-9].*[A-Za-z].*[0-9]", r"^[^0-9]*$",
    r"[a-z][A-Z]|[A-Z][a-z]*[A-Z]", r"^\W*[0-9a-fA-F]{16,}\W*$", r"^[^A-Za-z]*$", r"[A-Za-z0-9][+/_=-][A-Za-z0-9]",
    r"""^["'`]""", r"[=:]$", r"^[=:]+$", r"[@]|://",
    r"(?i)passw|secret|token|key|auth|bearer|credential|pwd",
)
MARKUP = r"[={};]"
OUT, BEGIN, INSIDE = 0, 1, 2
NEIGHBOURS = (0, -2, -1, 1)


class Tagger(NamedTuple):
    """Weights per neighbour, shape and tag; per kind of text and tag; and between tags."""

    shapes: np.ndarray
    kind: np.ndarray
    moves: np.ndarray


def pattern_spans(text: str) -> list[tuple[int, int, str, int, int]]:
    """Start, end, kind and the value's start and end for each pattern match, in reading order."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), order, m.end(), kind, m.start(group), m.end(group)))
    return [(s, e, kind, a, b) for s, _, e, kind, a, b in sorted(found)]


def _shapes(vocab: pa.Array) -> np.ndarray:
    flags = [pc.match_substring_regex(vocab, s).to_numpy(zero_copy_only=False) for s in SHAPES]
    return np.column_stack([*flags, np.ones(len(vocab), bool)]).astype(np.float32)


def _kinds(parts: arrow_text.Parts, shapes: np.ndarray, rows: int) -> np.ndarray:
    """Features of each text: how much of it looks like markup, and like numbers."""
    n = np.maximum(np.bincount(parts.row, minlength=rows), 1)
    markup = pc.match_substring_regex(parts.vocab, MARKUP).to_numpy(zero_copy_only=False)
    shares = [np.bincount(parts.row, weights=f[parts.index], minlength=rows) / n for f in (markup, shapes[:, 4])]
    return np.column_stack([s > least for s in shares for least in (0.02, 0.2)]).astype(np.float32)


def _at(values: np.ndarray, row: np.ndarray, shift: int) -> np.ndarray:
    """``values`` of the word ``shift`` places on, or zeros beyond the text."""
    out = np.zeros_like(values)
    if shift == 0:
        return values
    a, b = (slice(-shift, None), slice(None, shift)) if shift < 0 else (slice(None, -shift), slice(shift, None))
    same = row[a] == row[b]
    out[a][same] = values[b][same]
    return out


def best_tags(scores: np.ndarray, moves: np.ndarray) -> list[int]:
    """Most likely tags (Viterbi) for one text; ``scores`` has a row per word."""
    back, best = [], [scores[0, OUT], scores[0, BEGIN], -np.inf]
    m = moves.tolist()
    for s in scores[1:].tolist():
        into = [max((best[a] + m[a][b], a) for a in (OUT, BEGIN, INSIDE)) for b in (OUT, BEGIN, INSIDE)]
        back.append([a for _, a in into])
        best = [v + x for (v, _), x in zip(into, s)]
    tags = [int(np.argmax(best))]
    for b in reversed(back):
        tags.append(b[tags[-1]])
    return tags[::-1]


def _posteriors(scores: np.ndarray, moves: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tag and transition expectations of padded sequences by forward and backward sums."""
    n, length, k = scores.shape
    start = np.array([0.0, 0.0, -50.0])
    add = lambda x, axis: np.logaddexp.reduce(x, axis=axis)
    ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0] + start
    for t in range(1, length):
        ahead[:, t] = np.where(real[:, t, None], add(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t], ahead[:, t - 1])
    for t in range(length - 2, -1, -1):
        behind[:, t] = np.where(real[:, t + 1, None],
                                add(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2), behind[:, t + 1])
    total = add(ahead[:, -1], 1)[:, None, None]
    tags = np.exp(ahead + behind - total) * real[..., None]
    pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None, :] - total[..., None])
    return tags, (pairs * real[:, 1:, None, None]).sum(axis=(0, 1))


def train(texts: list[str], around: int = 12, steps: int = 150) -> Tagger | None:
    """Fit the tagger to windows of ``around`` words about each value that a pattern finds.

    Every window about a secret is joined by one about an unlabelled word that holds
    a digit or is long, where the text has one. None if the texts hold no secret.
    """
    parts = arrow_text.words(pa.array(texts, pa.string()))
    if not len(parts.row):
        return None
    shapes = _shapes(parts.vocab)
    kinds = _kinds(parts, shapes, len(texts))
    tags = np.zeros(len(parts.row), np.int64)
    first = np.searchsorted(parts.row, np.arange(len(texts) + 1))
    centres = []
    for i, text in enumerate(texts):
        values = [(a, b) for *_, a, b in pattern_spans(text)]
        at = [m.span() for m in WORD.finditer(text)] if values else []
        starts = np.array([s for s, _ in at])
        for a, b in values:
            lo, hi = np.searchsorted(starts, a, side="right") - 1, np.searchsorted(starts, b) - 1
            tags[first[i] + lo:first[i] + hi + 1] = INSIDE
            tags[first[i] + lo] = BEGIN
            centres.append(first[i] + lo)
    if not centres:
        return None
    odd = np.flatnonzero((tags == OUT) & (shapes[parts.index][:, [1, 4]].any(axis=1)))
    centres += odd[:: max(1, len(odd) // len(centres))].tolist()
    at = np.array(centres)[:, None] + np.arange(-around, around + 1)
    real = (at >= 0) & (at < len(tags))
    at = np.clip(at, 0, len(tags) - 1)
    real &= parts.row[at] == parts.row[np.array(centres)][:, None]
    # Padding must follow the words, so each window starts at its first word.
    order = np.argsort(~real, axis=1, kind="stable")
    at, real = np.take_along_axis(at, order, 1), np.take_along_axis(real, order, 1)
    own = shapes[parts.index]
    seen = np.concatenate([*(_at(own, parts.row, k) for k in NEIGHBOURS), kinds[parts.row]], axis=1)[at]
    seen *= real[..., None]
    gold = np.eye(3)[tags[at]] * real[..., None]
    pairs = np.einsum("nti,ntj->ij", gold[:, :-1], gold[:, 1:])
    weights, moves = np.zeros((seen.shape[2], 3)), np.zeros((3, 3))
    moves[OUT, INSIDE] = -50
    steps_of = [np.zeros_like(weights), np.zeros_like(moves)]
    for _ in range(steps):
        tag, pair = _posteriors(seen @ weights, moves, real)
        for value, slope, past in ((weights, np.einsum("ntf,nty->fy", seen, gold - tag) - 0.1 * weights, steps_of[0]),
                                   (moves, pairs - pair, steps_of[1])):
            past += slope ** 2
            value += 0.5 * slope / np.sqrt(past + 1e-8)
        moves[OUT, INSIDE] = -50
    width = shapes.shape[1]
    return Tagger(weights[:width * len(NEIGHBOURS)].reshape(len(NEIGHBOURS), width, 3),
                  weights[width * len(NEIGHBOURS):], moves)


def tagged_words(texts: pa.Array, tagger: Tagger) -> dict[int, list[tuple[int, int]]]:
    """First and last word of each secret that the tagger sees, by row."""
    parts = arrow_text.words(texts)
    if not len(parts.row):
        return {}
    shapes = _shapes(parts.vocab)
    scores = (_kinds(parts, shapes, len(texts)) @ tagger.kind)[parts.row]
    for k, weights in zip(NEIGHBOURS, tagger.shapes):
        scores += _at((shapes @ weights)[parts.index], parts.row, k)
    # A text whose words all lose more by a tag than two moves can win back has no secret.
    gain = 2 * max(0.0, float((tagger.moves - tagger.moves[OUT, OUT]).max()))
    hopeful = np.unique(parts.row[scores[:, 1:].max(axis=1) - scores[:, OUT] + gain > 0])
    found = {}
    for r in hopeful.tolist():
        a, b = np.searchsorted(parts.row, [r, r + 1])
        tags = np.array([*best_tags(scores[a:b], tagger.moves), OUT])
        starts = np.flatnonzero(tags == BEGIN)
        ends = [int(s + 1 + np.argmax(tags[s + 1:] != INSIDE)) - 1 for s in starts]
        if len(starts):
            found[r] = list(zip(starts.tolist(), ends))
    return found


def uncovered(text: str, start: int, end: int, spans: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """Parts of a stretch of ``text`` outside ``spans`` (by start) that hold more than white space and ``EDGES``."""
    parts = []
    for a, b, _ in [*spans, (end, end, "")]:
        part = text[start:min(a, end)] if start < a else ""
        if part.strip(EDGES + SPACES):
            s = start + len(part) - len(part.lstrip(SPACES))
            parts.append((s, s + len(part.strip(SPACES))))
        start = max(start, b)
    return parts


def _spans(texts: pa.Array, tagger: Tagger | None) -> list[list[dict]]:
    tagged = tagged_words(texts, tagger) if tagger else {}
    matched = set(np.flatnonzero(pc.match_substring_regex(texts, MAY_MATCH).to_numpy(zero_copy_only=False)).tolist())
    out: list[list[dict]] = [[] for _ in range(len(texts))]
    for r in sorted(matched | tagged.keys()):
        text = texts[r].as_py()
        spans = [(s, e, kind) for s, e, kind, _, _ in pattern_spans(text)] if r in matched else []
        at = [m.span() for m in WORD.finditer(text)] if r in tagged else []
        more = []
        for a, b in tagged.get(r, ()):
            s, e = at[a][0], at[b][1]
            s += len(text[s:e]) - len(text[s:e].lstrip(EDGES))
            e -= len(text[s:e]) - len(text[s:e].rstrip(EDGES))
            more += [(x, y, TAGGED) for x, y in uncovered(text, s, e, spans)]
        # Sorting is stable: at equal starts, patterns keep their order and come first.
        out[r] = [{"kind": k, "start": s, "end": e} for s, e, k in sorted(spans + more, key=lambda x: x[0])]
    return out


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def secret_spans(text: Column, tagger: Tagger | None) -> Column:
    """Array of (kind, start, end) by start: pattern matches, and what they leave of tagged words.

    Places count code points; ``end`` is exclusive. Null and empty texts have none.
    """
    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([s for _, part in arrow_text.slices(texts) for s in _spans(part, tagger)], SPANS)

    return find(text)


def trained(docs: DataFrame, key: str = "doc_id", text: str = "text", examples: int = 300,
            longest: int = 20_000) -> Tagger | None:
    """Tagger fitted to at most ``examples`` documents with a pattern match.

    They are taken in the order of a hash of the key, so equal tables give equal
    taggers; texts over ``longest`` characters are not used for training. Only the lowest
    hashes are read, a larger share of them until there are enough examples, so that the
    driver gets about as many rows from a large table as from a small one.
    """
    @F.arrow_udf("boolean")
    def may_match(texts: pa.Array) -> pa.Array:
        return pc.match_substring_regex(pc.fill_null(texts, ""), MAY_MATCH)

    placed = docs.select(F.xxhash64(key).alias("place"), F.col(text).alias("text"))
    share, rows = min(1.0, 40 * examples / max(1, docs.count())), []
    while share and len(rows) < examples:
        low = placed.where(F.col("place") <= int(share * 2 ** 64) - 2 ** 63 - 1) if share < 1 else placed
        rows = low.where(F.length("text") <= longest).where(may_match("text")) \
            .orderBy("place", "text").limit(examples).collect()
        share = min(1.0, 8 * share) if share < 1 else 0
    return train([r["text"] for r in rows])


def with_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``secrets``, the spans of each text; a column of that name is replaced."""
    return docs.withColumn("secrets", secret_spans(F.col(text), trained(docs, key, text)))


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every span replaced by ``mask``; overlapping spans are replaced as one.

    ``spans`` lie in the text, are not empty and are sorted by start. Spark's own
    expressions replace them, so a task that also finds them needs one Python worker, not two.
    """
    # Between spans, text is kept from the i-th least end to the start of span i + 1, if that comes later.
    starts = F.concat(F.array(F.lit(0).cast("long")), F.sort_array(spans["end"]))
    ends = F.concat(spans["start"], F.array(F.length(text).cast("long")))

    def kept(wide: Column, start: Column, end: Column) -> Column:
        part = F.substring(wide, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int"))
        # Decoding takes off a byte order mark; with this one, a mark of the text's own stays.
        return F.when(start <= end, F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), part), "UTF-32"))

    # UTF-32 has four bytes a character, so a place is found without reading what precedes it.
    # As an element of an array, the encoded text is made once, not for each part.
    joined = F.transform(F.array(F.encode(text, "UTF-32")), lambda wide: F.array_join(
        F.zip_with(starts, ends, lambda start, end: kept(wide, start, end)), mask))
    return F.when(F.size(spans) > 0, joined[0]).otherwise(text)
