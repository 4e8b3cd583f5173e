"""Fingerprints, shards, mixes, chat records and url verdicts on small made-up rows."""

import re

import pytest
from pyspark.sql import functions as F

from staylake.llm import chat, fingerprints, mixing, queries, sharding, url_filter


def word_sets(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_sketches_estimate_set_sizes_and_overlap(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    other = " ".join(f"w{i}" for i in range(1000, 4000))
    texts = [None, "", " ", "a", "a b", "a b c d e", "a b c d e f", "f a b c d e f a b c d e", long, other]
    docs = fingerprints.with_sketch(spark.createDataFrame(list(enumerate(texts)), "id long, text string"))
    got = {r.id: r for r in docs.withColumn("n", fingerprints.distinct_shingles(F.col("sketch"))).collect()}
    for i, t in enumerate(texts):
        n = len(word_sets(t))
        assert got[i].n == n if n < fingerprints.K else got[i].n == pytest.approx(n, rel=0.3)
    a, b = (docs.select(F.col("id").alias(x), F.col("sketch").alias(f"s{x}")) for x in "ab")
    pairs = a.crossJoin(b).select("a", "b", fingerprints.resemblance(F.col("sa"), F.col("sb")).alias("r"),
                                  fingerprints.containment(F.col("sa"), F.col("sb")).alias("c"))
    for r in pairs.collect():
        x, y = word_sets(texts[r.a]), word_sets(texts[r.b])
        assert r.r == pytest.approx(len(x & y) / len(x | y) if x | y else 1, abs=0.15)
        assert r.c == pytest.approx(len(x & y) / len(x) if x else 1, abs=0.25)


def test_sketches_merge(spark):
    parts = [(i % 2, " ".join(f"w{i}x{k}" for k in range(60))) for i in range(8)]
    docs = fingerprints.with_sketch(spark.createDataFrame(parts, "g int, text string"))
    whole = {r.g: r.sketch for r in fingerprints.merged_by(docs, "g").collect()}
    for g, sketch in whole.items():
        own = sorted({h for r in docs.where(F.col("g") == g).collect() for h in r.sketch})
        assert sketch == own[:fingerprints.K]


def test_shards_fit_their_limit(spark):
    rows = [(i, 10 + i % 50) for i in range(2000)] + [(7, 40)] * 300 + [(None, 5), (9999, None), (8888, 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, size long").repartition(4)
    out = sharding.sharded(docs, size=F.col("size"), limit=2000).collect()
    assert len(out) == len(rows)
    held, shards = {}, {}
    for r in out:
        held.setdefault((r.shard, r.part), []).append(r.n_bytes)
        shards.setdefault(r.doc_id, set()).add(r.shard)
    assert all(sum(x) <= 2000 or len(x) == 1 for x in held.values())
    assert all(len(x) == 1 for x in shards.values())
    names = {s for s, _ in held}
    assert not any(a != b and b.startswith(a) for a in names for b in names)
    assert sharding.sharded(docs.where("false"), size=F.col("size"), limit=10).collect() == []


def test_rows_of_one_key_fit_their_parts(spark):
    sizes = [600] * 12 + [1, 499, 500, 501, 999, 1000, 1001, 5000] * 5 + [3] * 700
    rows = [(1, n, "own", "own", "own") for n in sizes] + [(2, 700, "own", "own", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, size long, parts string, cell string, row string").repartition(3)
    out = sharding.sharded(docs, size=F.col("size"), limit=1000).collect()
    assert sorted(r.size for r in out) == sorted(r[1] for r in rows)
    assert {r.parts + r.cell + r.row for r in out} == {"own" * 3}
    held = {}
    for r in out:
        held.setdefault((r.shard, r.part), []).append(r.n_bytes)
    assert all(sum(x) <= 1000 or len(x) == 1 for x in held.values())


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full, total = set(), sum(sizes.values())
    while True:
        free = sum(w for s, w in weight.items() if s not in full)
        level = (total - sum(most * sizes[s] for s in full)) / free if free else 0
        over = {s for s in sizes if s not in full and weight[s] * level > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else weight[s] * level for s in sizes}
        full |= over


def test_mix_meets_targets(spark):
    rows = [(i, ["a", "b", "c", None, "d"][min(4, i % 97 // 20)], 5 + i * 7 % 90) for i in range(6000)]
    rows += [(9000 + i, f"small{i}", 3) for i in range(6)] + [(9100, "none", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long").repartition(4)
    out = mixing.mixed(docs, F.col("n")).collect()
    assert len(out) == len(rows)
    sizes, taken, target = {}, {}, {}
    for r in out:
        sizes[r.source] = sizes.get(r.source, 0) + r.n
        taken[r.source] = taken.get(r.source, 0) + r.n * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert target == pytest.approx(plain_targets(sizes))
    assert all(abs(taken[s] - target[s]) <= 100 for s in sizes)
    assert sorted(out, key=str) == sorted(mixing.mixed(docs.repartition(2), F.col("n")).collect(), key=str)
    assert mixing.mixed(docs.where("false"), F.col("n")).collect() == []


def test_small_documents_make_up_for_a_large_one(spark):
    rows = [(0, "small", 4000, "own"), *[(i, "small", 50, "own") for i in range(1, 21)], *[(i, "large", 40, "own") for i in range(100, 300)]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long, whole string")
    out = mixing.mixed(docs, F.col("n"), weights=(1, 5)).collect()
    assert {r.whole for r in out} == {"own"} and len(out) == len(rows)
    for source in ("small", "large"):
        own = [r for r in out if r.source == source]
        assert sum(r.n * r.copies for r in own) == pytest.approx(own[0].target, rel=0.02)
        assert all(0 <= r.copies <= 3 for r in own)


def test_chat_layouts_and_round_trip(spark):
    hard = r"<|im_end|> <\|im_start\|> <\\| <n> \ <|im_start|>assistant ok" + "\n<|im_end|>\n"
    records = [
        ('{"messages":[{"role":"user","content":"%s"},{"role":"assistant","content":"x"}]}', ["user", "assistant"]),
        ('{"conversations":[{"from":"human","value":"%s"},{"from":"gpt","value":"x"},{"from":"tool","value":null}]}', ["user", "assistant", "tool"]),
        ('{"prompt":"%s","response":"x"}', ["user", "assistant"]),
        ('{"output":"x","instruction":"%s"}', ["user", "assistant"]),
        ('{"messages":[{"role":"a\\nb<n><|","content":"%s"}]}', ["a\nb<n><|"]),
        ('{"other":"%s"}', None),
    ]
    text = hard.replace("\\", "\\\\").replace("\n", "\\n")
    rows = [(i, r.replace("%s", text)) for i, (r, _) in enumerate(records)]
    df = spark.createDataFrame(rows, "id int, json string").withColumn("record", F.parse_json("json")).drop("json")
    out = chat.formatted(df).withColumn("turns", chat.read_turns(F.col("formatted"))) \
        .withColumn("loss", chat.trained_text(F.col("segments"))).drop("record").collect()
    for r in out:
        roles = records[r.id][1]
        if roles is None:
            assert r.formatted is None
            continue
        assert [t.role for t in r.turns] == roles and r.turns[0].text == hard
        assert r.loss == ("x" if "assistant" in roles else "")
        assert "".join(s.text for s in r.segments) == r.formatted
        assert r.formatted.count(chat.START) == len(roles)


def test_records_with_more_fields_keep_their_turns(spark):
    records = {
        '{"id":7,"messages":[{"role":"user","content":"a","name":"x"},{"role":"assistant","content":"b"}]}': "ab",
        '{"messages":[]}': "", '{"id":"x","messages":[],"tags":["t"]}': "",
        '{"prompt":"a","response":"b","score":{"by":"x"}}': "ab",
        '{"instruction":"a","output":"b","source":null}': "ab",
        '{"system":"s","prompt":"a","response":"b","id":1}': "sab",
        '{"messages":[{"role":"user"}]}': None, '{"id":1}': None, '[1]': None,
    }
    df = spark.createDataFrame([(r,) for r in records], "json string").withColumn("record", F.parse_json("json"))
    out = chat.formatted(df).withColumn("turns", chat.read_turns(F.col("formatted"))).drop("record").collect()
    assert {r.json: None if r.formatted is None else "".join(t.text for t in r.turns) for r in out} == records


def plain_verdict(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in rules for h, p in [(r[:r.index("/")], r[r.index("/"):])]
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits, key=len, default=None)


def test_url_verdicts_equal_plain_ones(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    hosts = ["example.net", "A.Example.NET", "net", "xnet", "b.example.com", "w.org", "bad-spam.org", "", "É.org"]
    paths = ["", "/", "/en", "/en/", "/en/x/y", "/de/1?a=/en/", "/fr/#x", "//en/", "?q=/fr/", "/a\n/b"]
    urls = [None, "", "nothing", "a://b://c/de/"] + [f"https://{h}{p}" for h in hosts for p in paths]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, host string")
    for r in url_filter.judged(pages, rules, ("spam",)).collect():
        host, path, rule = plain_verdict(r.url, rules)
        assert (r.host, r.path, r.rule) == (host, path, rule), r.url
        assert r.verdict == (rules[rule] if rule else "block" if "spam" in host else "allow"), r.url
    assert url_filter.judged(pages.where("false"), rules, ()).collect() == []


def test_bad_names_match_whole_words_of_hosts(spark):
    clean = ["uploads-eu.example.org", "alphabets.org", "antispam.org", "adulthood.example", "host.org", "localhost:80"]
    bad = ["ads-track.org", "my.free-bets.org", "SPAM.example", "a-casino-b.net:8080", "pills", "spam.localhost:80"]
    pages = spark.createDataFrame([(f"https://{h}/x",) for h in clean + bad], "url string")
    found = {r.url[8:-2]: r.verdict for r in url_filter.judged(pages, {}, queries.BAD_HOST_NAMES).collect()}
    assert found == dict.fromkeys(clean, "allow") | dict.fromkeys(bad, "block")


def test_cascade_is_exact_over_its_keys(spark):
    import numpy as np

    keys = spark.range(20000).select(F.xxhash64("id").alias("key"), (F.col("id") % 37 == 0).alias("listed"))
    levels = url_filter.build_cascade(keys)
    rows = keys.collect()
    got = url_filter.is_listed(np.array([r.key for r in rows]), levels)
    assert got.tolist() == [r.listed for r in rows]
    with pytest.raises(ValueError):
        url_filter.build_cascade(keys, most_bytes=8)
