"""Rule-based quality judgement of documents, with language references from the corpus.

Counts catch short, repetitive texts. Texts that pass them are compared with what
their language looks like: the shares of character classes and of the language's
most common words, by Jensen-Shannon distance. How far a text may lie from its
language's words follows from the language and from the length of the text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylake.llm import arrow_text
from staylake.llm.text import word_array

SYMBOLS = "[#*$%&|<>]"
# Character classes told apart; characters of none of them form one more class.
CLASSES = (r"\p{Ll}", r"\p{Lu}", r"\p{N}", SYMBOLS)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Common words are compared in groups that make up this share of their language or
# more, as single words are too rare in short texts to compare.
GROUP_SHARE = 0.01
# Topics and passages in other languages may move a text of any length this far from its language.
TOPIC_DISTANCE = 0.22


class Reference(NamedTuple):
    """Shares in one language: of character classes, and of groups of common words plus all others.

    ``groups`` has the group of each common word, then that of all other words.
    """

    classes: np.ndarray
    words: pa.Array
    groups: np.ndarray
    shares: np.ndarray


def word_groups(shares: np.ndarray) -> np.ndarray:
    """Group of each common word, given their shares from the largest on, then that of all others."""
    groups, group, held = [], 0, 0.0
    for share in shares:
        groups.append(group)
        held += share
        if held >= GROUP_SHARE:
            group, held = group + 1, 0.0
    return np.array([*groups, groups[-1] + 1 if groups else 0])


def language_counts(docs: DataFrame, text: str, lang: str, common: int = 50) -> DataFrame:
    """Words of all documents of each language: one row with its total counts and most common words."""
    words = docs.select(F.col(lang).cast("string").alias("lang"), F.explode(word_array(F.col(text))).alias("word"))
    counted = words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = counted.withColumn("rank", rank).where(F.col("rank") <= common) \
        .groupBy(F.col("lang").alias("of")).agg(F.sort_array(F.collect_list(F.struct("rank", "word", "n"))).alias("top"))
    classes = F.array(*(F.sum(F.regexp_count("word", F.lit(c)) * F.col("n")) for c in CLASSES))
    totals = counted.groupBy("lang").agg(
        F.sum("n").alias("size"), F.sum(F.length("word") * F.col("n")).alias("chars"), classes.alias("classes"))
    return totals.join(top, F.col("lang").eqNullSafe(F.col("of"))).drop("of")


def reference(counts: Row | dict) -> Reference:
    """Reference from a row of ``language_counts``."""
    kinds = np.array([*counts["classes"], counts["chars"] - sum(counts["classes"])], float)
    uses = np.array([w["n"] for w in counts["top"]], float)
    uses = np.append(uses, counts["size"] - uses.sum())
    groups = word_groups(uses[:-1] / uses.sum())
    return Reference(kinds / kinds.sum(), pa.array([w["word"] for w in counts["top"]], pa.string()), groups,
                     np.bincount(groups, uses) / uses.sum())


def js_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of counts from the reference shares."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    m = (p + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        a = np.where(p > 0, p * np.log2(p / m), 0).sum(axis=1)
        b = np.where(reference > 0, reference * np.log2(reference / m), 0).sum(axis=1)
    return np.sqrt(np.clip((a + b) / 2, 0, 1))


def word_limits(shares: np.ndarray, n_words: np.ndarray, spread: float) -> np.ndarray:
    """Largest word distance at which texts of ``n_words`` words pass for their language.

    Words drawn at random from the language lie about sqrt((groups - 1) / (8 ln 2 n))
    away from it; ``spread`` times that is allowed besides TOPIC_DISTANCE. The limit
    stays below the distance of a text without any common word, unless the language
    has so few common words that such texts are to be expected.
    """
    n = np.maximum(n_words, 1)
    limits = np.hypot(TOPIC_DISTANCE, spread * np.sqrt((len(shares) - 1) / (8 * np.log(2) * n)))
    without = js_distance(np.eye(len(shares))[-1:], shares)[0]
    return np.where(shares[-1] ** n < 1e-6, np.clip(limits, TOPIC_DISTANCE, max(TOPIC_DISTANCE, 0.95 * without)), limits)


def _repeated_words(parts: arrow_text.Parts, rows: int) -> np.ndarray:
    """Words per row that lie in a three-word window found more than once in the row."""
    row, w = parts.row, parts.index.astype(np.uint64)
    if len(w) < 3:
        return np.zeros(rows, np.int64)
    # Odd multipliers spread each window over 64 bits.
    mix = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
    keys = (w[:-2] + 1) * mix[0] ^ (w[1:-1] + 1) * mix[1] ^ (w[2:] + 1) * mix[2] ^ (row[2:].astype(np.uint64) + 1) * mix[3]
    inside = np.flatnonzero(row[:-2] == row[2:])
    keys = keys[inside]
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = inside[order[np.append(same, False) | np.append(False, same)]]
    covered = np.zeros(len(w), bool)
    for k in range(3):
        covered[twice + k] = True
    return np.bincount(row[covered], minlength=rows)


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines per row that hold a word and equal an earlier line of the row."""
    parts = arrow_text.lines(texts)
    worded = pc.match_substring_regex(parts.vocab, r"[^ \t-\r]").to_numpy(zero_copy_only=False)
    if not len(worded):
        return np.zeros(len(texts), np.int64)
    kept = worded[parts.index]
    row, line = parts.row[kept].astype(np.int64), parts.index[kept]
    distinct = np.unique(row * len(worded) + line) // len(worded)
    return np.bincount(row, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def _measure(texts: pa.Array, langs: pa.Array, references: dict, spread: float) -> list[np.ndarray]:
    rows = len(texts)
    parts = arrow_text.words(texts)
    chars = pc.utf8_length(parts.vocab).to_numpy(zero_copy_only=False)
    kinds = [pc.count_substring_regex(parts.vocab, c).to_numpy(zero_copy_only=False) for c in CLASSES]
    per_row = [arrow_text.row_sums(parts.row, k[parts.index] if len(k) else parts.row, rows) for k in (*kinds, chars)]
    word_chars = per_row.pop()
    classes = np.column_stack([*per_row, word_chars - sum(per_row)])
    n_words = np.bincount(parts.row, minlength=rows)
    class_distance, word_distance, word_limit = np.zeros(rows), np.zeros(rows), np.ones(rows)
    coded = langs.dictionary_encode(null_encoding="encode")
    code = coded.indices.to_numpy(zero_copy_only=False)
    names, code_of_part = coded.dictionary.to_pylist(), code[parts.row]
    by_row, by_part = np.argsort(code, kind="stable"), np.argsort(code_of_part, kind="stable")
    row_ends, part_ends = (np.cumsum(np.bincount(c, minlength=len(names))) for c in (code, code_of_part))
    at = np.zeros(rows, np.int64)
    for i, name in enumerate(names):
        if name not in references:
            continue
        ref, own = references[name], by_row[row_ends[i - 1] if i else 0:row_ends[i]]
        mine = by_part[part_ends[i - 1] if i else 0:part_ends[i]]
        width = len(ref.shares)
        used, word = np.unique(parts.index[mine], return_inverse=True)
        place = pc.fill_null(pc.index_in(parts.vocab.take(pa.array(used)), ref.words), len(ref.words))
        at[own] = np.arange(len(own))
        cells = at[parts.row[mine]] * width + ref.groups[place.to_numpy(zero_copy_only=False)][word]
        uses = np.bincount(cells, minlength=len(own) * width).reshape(len(own), width)
        class_distance[own] = js_distance(classes[own], ref.classes)
        word_distance[own] = js_distance(uses, ref.shares)
        word_limit[own] = word_limits(ref.shares, n_words[own], spread)
    return [n_words, word_chars, per_row[CLASSES.index(SYMBOLS)],
            _repeated_lines(texts), _repeated_words(parts, rows), class_distance, word_distance, word_limit]


def judged(docs: DataFrame, text: str = "text", lang: str = "lang", min_words: int = 50,
           max_class_distance: float = 0.3, word_spread: float = 1.9, languages: int = 1000) -> DataFrame:
    """Add counts, distances from the language and the verdict ``kept`` to each document.

    * ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (repeats of an
      earlier line), ``n_repeat_words`` (words in repeated three-word windows);
    * ``base_failed``: under ``min_words`` words, or over half of the words repeated;
    * ``class_distance``, ``word_distance``: from the references of the document's
      language. ``word_limits`` tells how ``word_spread`` bounds the second.

    Null texts count as empty and fail. Documents without a language are compared
    among themselves. Columns of the added names are replaced.

    The references of the ``languages`` largest languages travel with the tasks; those
    of all others are joined to their documents.
    """
    arrow_text.bound_batches(docs.sparkSession)
    counts = language_counts(docs, text, lang).checkpoint()
    largest = counts.orderBy(F.desc("size"), "lang").limit(languages).collect()
    references = {r["lang"]: reference(r) for r in largest}
    added = [*COUNTS, "class_distance", "word_distance"]
    names = [*added, "word_limit"]
    kinds = [pa.int64()] * len(COUNTS) + [pa.float64()] * 3

    @F.arrow_udf(", ".join(f"{n} {'long' if k == pa.int64() else 'double'}" for n, k in zip(names, kinds)))
    def measure(texts: pa.Array, langs: pa.Array, joined: pa.Array) -> pa.Array:
        first = {name: i for i, name in enumerate(langs.to_pylist())} if joined.null_count < len(joined) else {}
        known = references | {name: reference(joined[i].as_py()) for name, i in first.items() if joined[i].is_valid}
        found = [[np.empty(0)] * len(names)] + [
            _measure(part, langs.slice(at, len(part)), known, word_spread) for at, part in arrow_text.slices(texts)]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(c), k, safe=False) for c, k in zip(zip(*found), kinds)], names=names)

    name, none = F.col(lang).cast("string"), F.lit(None).cast(counts.schema)
    out = docs.withColumn("_counts", none)
    if counts.count() > len(largest):
        travels = F.coalesce(name.isin([n for n in references if n is not None]), F.lit(None in references))
        others = counts.select(F.col("lang").alias("_of"), F.struct(*counts.columns).alias("_joined"))
        joined = docs.where(~travels).join(others, name.eqNullSafe(F.col("_of")), "left")
        out = out.where(travels).union(joined.select(*docs.columns, "_joined"))
    out = out.withColumn("_measured", measure(F.col(text), name, F.col("_counts"))).drop("_counts")
    out = out.withColumns({n: F.col(f"_measured.{n}") for n in added})
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    unlike = (F.col("class_distance") > max_class_distance) | (F.col("word_distance") > F.col("_measured.word_limit"))
    return out.withColumn("base_failed", failed).withColumn("kept", ~failed & ~unlike).drop("_measured")
