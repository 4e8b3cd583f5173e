"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

Documents whose signatures agree in a band are candidates. Their signatures are
compared batch by batch; a pair is dropped as soon as the posterior probability that
it is similar enough falls below the accepted miss probability. Survivors are
compared on their full shingle sets, and links are joined into groups.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm import arrow_text
from staylake.llm.components import components

HASHES, ROWS, BATCH = 128, 5, 32
BANDS = HASHES // ROWS
# Most members of a bucket, and bytes of their texts, that one task compares with as many others.
CELL, CELL_BYTES = 1000, 8 << 20
# Each mask orders keys anew, so its least key is another member of a bucket.
ORDERS = (0, -1, 0x2AAAAAAAAAAAAAAA, 0x3333333333333333)

_draw = np.random.default_rng(1)
_TIMES = _draw.integers(0, 2**64, HASHES, np.uint64) | np.uint64(1)
_PLUS = _draw.integers(0, 2**64, HASHES, np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and 64-bit hash of each distinct shingle of ``size`` words, sorted.

    A-Z count as a-z. A text with fewer words is one shingle; one without words has none.
    """
    import xxhash

    parts = arrow_text.words(pc.ascii_lower(texts))
    coded = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in parts.vocab.to_pylist()), np.uint64, len(parts.vocab))
    h = coded[parts.index]
    count = np.bincount(parts.row, minlength=len(texts))
    place = np.arange(len(h)) - (np.cumsum(count) - count)[parts.row]
    left = count[parts.row] - place
    key = h.copy()
    for i in range(1, size):
        use = np.flatnonzero(left > i)
        key[use] = (key[use] ^ key[use] >> np.uint64(29)) * _MIX + h[use + i]
    whole = (left >= size) | (place == 0)
    row, key = parts.row[whole], key[whole]
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    new = np.append(True, (key[1:] != key[:-1]) | (row[1:] != row[:-1]))[:len(key)]
    return row[new], key[new]


def signatures(row: np.ndarray, key: np.ndarray, rows: int) -> np.ndarray:
    """MinHash signature per row: the low 16 bits of each of ``HASHES`` least hashes.

    Unlike texts agree in a number by chance once in 65,536; rows without shingles have zeros.
    """
    count = np.bincount(row, minlength=rows)
    full = count > 0
    first = (np.cumsum(count) - count)[full]
    out = np.zeros((rows, HASHES), np.uint16)
    if len(first):
        for j in range(HASHES):
            out[full, j] = np.minimum.reduceat(((key * _TIMES[j] + _PLUS[j]) >> np.uint64(32)).astype(np.uint32), first)
    return out


def least_matches(percent: int, miss: float) -> list[int]:
    """Fewest equal hashes, after each batch, with which a pair stays in question.

    With an even prior, the similarity after m of n matches is Beta(m + 1, n - m + 1),
    and the chance that it reaches s is that of at most m successes in n + 1 trials at s.
    """
    s, least = percent / 100, []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * s**m * (1 - s)**(n + 1 - m)
        least.append(m)
    return least


def in_question(a: np.ndarray, b: np.ndarray, least: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the signature pairs that no batch rules out, and their equal hashes."""
    at, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for k, m in enumerate(least):
        cut = slice(k * BATCH, (k + 1) * BATCH)
        matches = matches + (a[at, cut] == b[at, cut]).sum(axis=1)
        at, matches = at[matches >= m], matches[matches >= m]
    return at, matches


def _matrix(signature: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signature.to_pylist()), np.uint16).reshape(-1, HASHES)


def _sketch(text: Column, size: int) -> Column:
    @F.arrow_udf("n_shingles long, content binary, signature binary")
    def sketch(texts: pa.Array) -> pa.Array:
        from hashlib import blake2b

        sizes, contents, signed = [], [], []
        for _, part in arrow_text.slices(texts):
            row, key = shingles(part, size)
            ends = np.cumsum(np.bincount(row, minlength=len(part)))
            own = [key[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
            sizes += map(len, own)
            contents += [blake2b(k.tobytes(), digest_size=16).digest() for k in own]
            signed += [s.tobytes() for s in signatures(row, key, len(part))]
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), pa.array(signed, pa.binary())],
            names=["n_shingles", "content", "signature"])

    return sketch(text)


def _linked(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = [np.empty(0, bool)]
        for at, left in arrow_text.slices(a):
            for more, right in arrow_text.slices(b.slice(at, len(left))):
                sets = [shingles(t, size) for t in (left.slice(more, len(right)), right)]
                row, key = (np.concatenate(x) for x in zip(*sets))
                order = np.lexsort((key, row))
                row, key = row[order], key[order]
                twice = row[1:][(row[1:] == row[:-1]) & (key[1:] == key[:-1])]
                both = np.bincount(twice, minlength=len(right))
                out.append(100 * both >= percent * (np.bincount(row, minlength=len(right)) - both))
        return pa.array(np.concatenate(out))

    sides = [docs.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in ("a", "b")]
    return pairs.join(sides[0], "a").join(sides[1], "b") \
        .where(similar("text_a", "text_b")).select("a", "b").distinct()


def _links_apart(shared: DataFrame, signed: DataFrame, docs: DataFrame, grouped: DataFrame,
                 least: list[int], size: int, percent: int) -> DataFrame:
    """Links within buckets whose members still lie in different groups.

    Of two members in different groups, at least one lies outside the bucket's largest
    group. So only these outsiders ask, and all members answer. Both are cut into parts of
    at most about ``CELL`` members and ``CELL_BYTES`` of text, and each cell of an asking
    and an answering part is a task of its own. A cell compares the most similar pairs
    first and joins groups as it finds links; only these leave the cell.
    """
    def compare(group: pa.Table) -> pa.Table:
        node, joined = group["node"].to_numpy(), group["component"].to_numpy().copy()
        asks, answers, outside, leads = (group[c].to_numpy() for c in ("asks", "answers", "outside", "leads"))
        signed, band = _matrix(group["signature"].combine_chunks()), int(group["band"][0].as_py())
        sets = []
        for _, texts in arrow_text.slices(group["text"].combine_chunks()):
            row, key = shingles(texts, size)
            sets += np.split(key, np.searchsorted(row, np.arange(1, len(texts))))
        found = []
        for i in np.flatnonzero(asks & ~leads):
            at = np.flatnonzero(answers & ~leads & (joined != joined[i]) & (~outside | (node > node[i])))
            left, matches = in_question(np.broadcast_to(signed[i], (len(at), HASHES)), signed[at], least)
            at = at[left[np.argsort(-matches, kind="stable")]]
            # A pair that shares several bands is compared in the first of them.
            equal = (signed[at, :band * ROWS] == signed[i, :band * ROWS]).reshape(len(at), band, ROWS)
            for k in at[~equal.all(axis=2).any(axis=1)]:
                if joined[k] != joined[i]:
                    x, y = sets[i], sets[k]
                    both = np.count_nonzero(y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x)
                    if 100 * both >= percent * (len(x) + len(y) - both):
                        found.append(sorted((int(node[i]), int(node[k]))))
                        joined[joined == joined[k]] = joined[i]
        return pa.table({c: pa.array([f[n] for f in found], pa.int64()) for n, c in enumerate("ab")})

    joined = shared.join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))
    largest = joined.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("bucket").agg(F.count(F.lit(1)).alias("groups"), F.max(F.struct("n", "component"))["component"].alias("largest")) \
        .where("groups > 1").select("bucket", "largest")
    apart = joined.join(largest, "bucket").join(signed.select("node", "n_bytes"), "node") \
        .select("node", "bucket", "band", "component", F.array_contains("leaders", F.col("node")).alias("leads"),
                (F.col("component") != F.col("largest")).alias("outside"), "n_bytes").checkpoint()

    def parts(chosen: Column) -> Column:
        most = F.greatest(F.count_if(chosen) / CELL, F.sum(F.when(chosen, F.col("n_bytes"))) / CELL_BYTES)
        return F.ceil(most).cast("int")

    sizes = apart.groupBy("bucket").agg(parts(F.col("outside")).alias("rows"), parts(F.lit(True)).alias("columns"))
    place = lambda count: F.pmod(F.xxhash64("node"), count).cast("int")
    cell = lambda x, y: F.struct(x.alias("x"), y.alias("y"))
    answering = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda x: cell(x, place("columns")))
    asking = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda y: cell(place("rows"), y))
    cells = apart.join(sizes, "bucket") \
        .withColumn("cell", F.explode(F.when(F.col("outside"), F.array_union(answering, asking)).otherwise(answering))) \
        .withColumn("asks", F.col("outside") & (F.col("cell.x") == place("rows"))) \
        .withColumn("answers", F.col("cell.y") == place("columns"))
    texts = docs.select(F.col("id").alias("node"), "text").dropDuplicates(["node"])
    return cells.join(signed.select("node", "signature").join(texts, "node"), "node") \
        .select("bucket", "cell.x", "cell.y", "band", "node", "component", "asks", "answers", "outside", "leads", "signature", "text") \
        .groupBy("bucket", "x", "y").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                    percent: int = 80, miss: float = 1e-4) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of ``percent`` or more.

    Returns for each row: ``key``, ``n_shingles`` (distinct shingles of ``size`` words),
    ``component_id`` (least key of its group) and ``kept`` (true for that document).
    ``miss`` is the accepted chance to drop a pair that is similar enough.

    Equal shingle sets are one node from the start, so copies cost no comparison. In
    each bucket all members are first compared with a few of them; only members that
    stay in different groups after that are compared with one another. Keys are whole
    numbers; rows with one key count as one document. Texts without words and rows
    without a key stand alone and are kept.
    """
    arrow_text.bound_batches(docs.sparkSession)
    own = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sketched = own.withColumn("sketch", _sketch(F.col("text"), size)) \
        .select("id", F.octet_length("text").alias("n_bytes"), "sketch.*").checkpoint()
    full = sketched.where("n_shingles > 0 and id is not null")
    least_keys = full.groupBy("content").agg(F.min("id").alias("node"))
    signed = full.join(least_keys.select(F.col("node").alias("id"), "content"), ["id", "content"], "left_semi") \
        .select(F.col("id").alias("node"), "signature", "n_bytes").dropDuplicates(["node"]).checkpoint()

    width = 2 * ROWS
    bands = F.array(*[F.substring("signature", b * width + 1, width) for b in range(BANDS)])
    banded = signed.select("node", F.posexplode(bands).alias("band", "part")) \
        .select("node", "band", F.xxhash64("band", "part").alias("bucket"))
    # Grouped and joined back, so a bucket with a large share of all rows needs no task for itself.
    leader = lambda order: F.min(F.col("node").bitwiseXOR(F.lit(order))).bitwiseXOR(F.lit(order))
    buckets = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.array(*map(leader, ORDERS)).alias("leaders")) \
        .where("members > 1").drop("members")
    shared = banded.join(buckets, "bucket").checkpoint()

    least = least_matches(percent, miss)

    @F.arrow_udf("boolean")
    def plausible(a: pa.Array, b: pa.Array) -> pa.Array:
        out = np.zeros(len(a), bool)
        if len(a):
            out[in_question(_matrix(a), _matrix(b), least)[0]] = True
        return pa.array(out)

    to_leaders = shared.select("node", F.explode("leaders").alias("leader")).where("node <> leader") \
        .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
    sides = [signed.select(F.col("node").alias(c), F.col("signature").alias(f"signature_{c}")) for c in ("a", "b")]
    candidates = to_leaders.join(sides[0], "a").join(sides[1], "b") \
        .where(plausible("signature_a", "signature_b")).select("a", "b")
    links = _linked(candidates, own, size, percent).checkpoint()
    grouped = components(links)
    more = _links_apart(shared, signed, own, grouped, least, size, percent).checkpoint()
    if not more.isEmpty():
        grouped = components(links.union(more))

    node = full.select("id", "content").join(least_keys, "content").groupBy("id").agg(F.min("node").alias("node"))
    found = node.join(grouped, "node", "left").select("id", F.coalesce("component", "node").alias("component_id"))
    return sketched.select("id", "n_shingles").join(found, "id", "left").select(
        F.col("id").cast(docs.schema[key].dataType).alias(key), "n_shingles",
        F.coalesce("component_id", "id").cast("long").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))
