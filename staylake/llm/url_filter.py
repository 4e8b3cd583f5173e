"""Judges urls by lists of hosts and paths, held in a cascade of Bloom filters.

The first filter holds the listed keys, the second the other keys of the corpus that
the first lets through, the third the listed keys that the second lets through, and so
on until none is left. Over the keys that it was built from, the cascade is exact, and
it is small enough to travel with the tasks, so judging needs no join.
"""

from __future__ import annotations

from math import ceil, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Level(NamedTuple):
    """A Bloom filter: its bits in 64-bit words, and the number of places of a key."""

    words: np.ndarray
    hashes: int
    seed: int

    def places(self, keys: np.ndarray) -> np.ndarray:
        seeds = np.arange(1, self.hashes + 1, dtype=np.uint64) + np.uint64(self.seed * 64)
        x = keys.astype(np.uint64)[:, None] + seeds * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        return (x ^ x >> np.uint64(31)) % np.uint64(64 * len(self.words))

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = self.places(keys)
        return (self.words[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).all(axis=1)


def is_listed(keys: np.ndarray, levels: list[Level]) -> np.ndarray:
    """Whether each key hash is listed: the first filter that lacks it decides."""
    out, left = np.zeros(len(keys), bool), np.arange(len(keys))
    for depth, level in enumerate(levels):
        let_through = level.has(keys[left])
        out[left[~let_through]] = depth % 2 == 1
        left = left[let_through]
    out[left] = len(levels) % 2 == 1
    return out


def _filled(keys: DataFrame, count: int, miss: float, seed: int, most_bytes: int) -> Level:
    """Filter of ``keys``; tasks set bits and words are joined before the driver gets them."""
    hashes = max(1, round(log2(1 / miss)))
    size = ceil(count * hashes / np.log(2) / 64)
    if 8 * size > most_bytes:
        raise ValueError(f"a filter of {8 * size} bytes exceeds {most_bytes}; split the list by a hash of its keys")
    level = Level(np.zeros(size, np.uint64), hashes, seed)

    def bits(batches):
        for batch in batches:
            at = np.unique(level.places(batch.column(0).to_numpy()))
            values = (np.uint64(1) << (at & np.uint64(63))).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array(values)], ["word", "bits"])

    for r in keys.select("key").mapInArrow(bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).collect():
        level.words[r["word"]] = np.int64(r["bits"]).view(np.uint64)
    return level


def _passes(level: Level):
    @F.arrow_udf("boolean")
    def passes(keys: pa.Array) -> pa.Array:
        return pa.array(level.has(keys.to_numpy()))

    return passes


def build_cascade(keys: DataFrame, most_bytes: int = 64 << 20) -> list[Level]:
    """Filters for ``keys``: all distinct key hashes (``key``) of the corpus and whether each is ``listed``.

    ``most_bytes`` bounds each filter, and so what the driver holds and tasks receive.
    """
    keys = keys.checkpoint()
    sizes = {r["listed"]: r["count"] for r in keys.groupBy("listed").count().collect()}
    held, others = (keys.where(F.col("listed") == x).select("key") for x in (True, False))
    n, rest, levels = sizes.get(True, 0), sizes.get(False, 0), []
    while n:
        miss = min(0.5, n / max(rest, 1) / 2**0.5) if not levels else 0.5
        level = _filled(held, n, miss, len(levels), most_bytes)
        levels.append(level)

        held, others = others.where(_passes(level)("key")).checkpoint(), held
        n, rest = held.count(), n
    return levels


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z as a-z; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_keys(host: Column, path: Column, labels: int, folders: int) -> Column:
    """All keys that a rule for the url can have: the host and its parent domains, each with every leading folder.

    Keys stop at the most ``labels`` and ``folders`` (the host's own ``/`` counts) that a rule
    has, so a very long url has no more of them than a short one.
    """
    names, steps = F.split(host, r"\."), F.split(path, "/", folders + 1)
    last = F.least(F.size(names), F.lit(labels))
    domains = F.transform(F.sequence(F.lit(1), last), lambda i: F.array_join(F.slice(names, -i, i), "."))
    starts = F.transform(F.sequence(F.lit(1), F.size(steps) - 1), lambda i: F.concat(F.array_join(F.slice(steps, 1, i), "/"), F.lit("/")))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s))))
    return F.when((F.size(steps) > 1) & (host != ""), F.array_distinct(keys)).otherwise(F.array().cast("array<string>"))


def judged(pages: DataFrame, rules: dict[str, str], bad_names: tuple[str, ...], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to each row.

    ``rules`` gives a verdict for keys like ``example.net/en/``: a domain with all its
    subdomains, and a folder with all below it (keys end in ``/``). The longest rule
    that fits wins. Urls without a rule are blocked if a label of their host, or a word
    between its hyphens, is one of ``bad_names``; such hosts are listed with the rules. Null urls and urls
    without ``://`` have an empty host and path and are allowed. Columns of these names
    are replaced.
    """
    if bad := [r for r in rules if not r.endswith("/")]:
        raise ValueError(f"rules must end in '/': {bad}")
    split = pages.withColumn("host", url_host(F.col(url))).withColumn("path", url_path(F.col(url)))
    hosts = F.concat(F.lit("host:"), "host")
    labels = max((r.split("/")[0].count(".") + 1 for r in rules), default=1)
    keys = url_keys(F.col("host"), F.col("path"), labels, max((r.count("/") for r in rules), default=1))
    keyed = split.withColumn("_keys", F.concat(keys, F.array(hosts)))
    words = F.split(F.substr("name", F.lit(len("host:") + 1)), "[.:@-]")
    named = F.col("name").startswith("host:") & F.arrays_overlap(words, F.array(*map(F.lit, bad_names)).cast("array<string>"))
    universe = keyed.select("host", "path", "_keys").select(F.explode("_keys").alias("name")).distinct() \
        .select(F.xxhash64("name").alias("key"), (F.col("name").isin(*rules) | named).alias("listed")) \
        .groupBy("key").agg(F.max("listed").alias("listed"))
    levels = build_cascade(universe)

    @F.arrow_udf("array<boolean>")
    def listed(keys: pa.Array) -> pa.Array:
        flat = is_listed(keys.flatten().to_numpy(), levels)
        ends = np.concatenate([[0], np.cumsum(keys.value_lengths().to_numpy())]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))

    found = keyed.withColumn("_listed", listed(F.transform("_keys", lambda k: F.xxhash64(k)))) \
        .withColumn("_found", F.filter("_keys", lambda k, i: F.get(F.col("_listed"), i)))
    longest = F.array_max(F.transform(F.filter("_found", lambda k: ~k.startswith("host:")),
                                      lambda k: F.struct(F.length(k).alias("n"), k.alias("rule"))))
    blocking = [r for r, verdict in rules.items() if verdict == "block"]
    by_rule = F.when(F.col("rule").isin(*blocking), "block").otherwise("allow")
    return found.withColumn("rule", longest["rule"]).withColumn("verdict", F.when(F.col("rule").isNotNull(), by_rule).otherwise(
        F.when(F.size("_found") > 0, "block").otherwise("allow"))).drop("_keys", "_listed", "_found")
