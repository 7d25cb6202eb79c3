"""Benchmark search, licences, URL verdicts and shards on made-up rows."""

import itertools
import random
import re
import textwrap

import numpy as np
from pyspark.sql import functions as F

from tests.llm.conftest import words
from tillscope.llm import url_filter
from tillscope.llm.benchmark_leaks import benchmark_leaks
from tillscope.llm.curve_shards import curve_shards, hilbert_index
from tillscope.llm.license_scan import TEXTS, file_licences
from tillscope.llm.jobs import page_url_verdicts
from tillscope.llm.url_filter import HostFilter, Rule, hosts_under, judge_urls


def test_items_inside_long_and_odd_documents(spark, odd_docs, no_docs):
    items = [(1, words(30_000, 40)), (2, words(30_000, 18) + " " + words(1, 22)), (3, "TWO, words!"), (4, None), (5, ""), (None, "x"), (6, words(0, 92) + " q r s t")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id, r.n_shared) for r in benchmark_leaks(odd_docs, benchmark).collect()}
    assert found == {(10, 1, 36), (8, 3, 1), (9, 3, 1), (1, 6, 88), (2, 6, 88), (3, 6, 88)}
    assert benchmark_leaks(no_docs, benchmark).collect() == []
    assert benchmark_leaks(odd_docs, benchmark.limit(0)).collect() == []


def test_items_with_one_id_are_all_searched(spark, odd_docs):
    benchmark = spark.createDataFrame([(1, words(30_000, 40)), (1, words(200, 20)), (1, words(70_000, 20))], "item_id bigint, text string")
    found = sorted((r.doc_id, r.item_id, r.n_shared) for r in benchmark_leaks(odd_docs, benchmark.coalesce(1)).collect())
    assert found == [(4, 1, 16), (10, 1, 36)]


def contained_by_force(docs, items, size=5, threshold=0.8):
    words = lambda text: re.findall(r"[a-z0-9\u0080-\uffff]+", re.sub(r"([\u3040-\u30ff\u4e00-\u9fff\u0e00-\u0e7f])", r" \1 ", text.lower()))
    shingles = lambda w, n: {tuple(w[i : i + n]) for i in range(len(w) - n + 1)}
    for item, text in items:
        n = min(size, len(words(text)))
        wanted = shingles(words(text), n)
        for doc, own in docs:
            shared = len(wanted & shingles(words(own), n))
            if shared >= threshold * len(wanted):
                yield doc, item, shared


def test_items_of_all_sizes_like_brute_force(spark):
    rng = random.Random(6)
    some = lambda n: [f"v{rng.randrange(3_000)}" for _ in range(n)]
    items = [(i, some(rng.choice([2, 3, 4, 5, 8, 20, 60, 150, 700]))) for i in range(150)]
    docs = []
    for i in range(300):
        own = some(rng.randint(0, 2_000))
        for _, item in rng.sample(items, 3):
            passage = list(item)
            for _ in range(rng.randint(0, 1 + len(item) // 25)):
                passage[rng.randrange(len(passage))] = "changed"
            at = rng.randint(0, len(own))
            own[at:at] = passage
        docs.append((i, " ".join(own)))
    items = [(i, " ".join(w)) for i, w in items]
    # Made-up sentences, in a script without spaces too.
    items += [(500, "secret answer forty two"), (501, "\u4eca\u5929\u5929\u6c14\u5f88\u597d\u6211\u4eec\u53bb\u516c\u56ed")]
    docs += [(500, "They say the SECRET answer: forty-two, is known."), (501, "\u4ed6\u8bf4\u4eca\u5929\u5929\u6c14\u5f88\u597d\u6211\u4eec\u53bb\u516c\u56ed\u6563\u6b65\u5427")]
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    got = sorted((r.doc_id, r.item_id, r.n_shared) for r in found.collect())
    assert got == sorted(contained_by_force(docs, items)) and {(500, 500, 1), (501, 501, 7)} <= set(got)


def test_licences_stated_and_inherited(spark):
    files = [
        ("r/LICENSE", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software\nand more"),
        ("r/a/x.py", "print(1)\n# Licensed under the Apache License, Version 2.0.\nprint(2)"),
        ("r/a/y.py", None),
        ("r/b/copying.txt", "Released under the MIT License."),
        ("r/b/c/z.py", "the license of the work"),
        ("q/z.py", ""),
        (None, "Released under the MIT License."),
    ]
    got = {r.path: (r.licence, r.licence_file) for r in file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {
        "r/LICENSE": ("MIT", None),
        "r/a/x.py": ("Apache-2.0", None),
        "r/a/y.py": ("MIT", "r"),
        "r/b/copying.txt": ("MIT", None),
        "r/b/c/z.py": ("MIT", "r/b"),
        "q/z.py": (None, None),
        None: (None, None),
    }


GPL_HEADER = """\
This file is part of Example.

Example is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version {} of the License, or
(at your option) any later version.

Example is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""


def test_usual_licence_texts(spark):
    texts = {f.stem: f.read_text(encoding="utf-8") for f in TEXTS.glob("*.txt")}
    commented = lambda text, mark: "\n".join(mark + line for line in text.split("\n"))
    wrapped = lambda text: "\n\n".join(textwrap.fill(p, 60) for p in text.split("\n\n"))
    grant = next(p for p in texts["MIT"].split("\n\n") if p.startswith("Permission"))
    files = {f"{name}/COPYING": (wrapped(text), name) for name, text in texts.items()}
    files |= {
        "h/a.py": (commented(GPL_HEADER.format(3), "# ") + "\nimport os\nprint(os.name)", "GPL-3.0"),
        "h/b.c": ("/*\n" + commented(GPL_HEADER.format(2), " * ") + "\n */\nint main() {}", "GPL-2.0"),
        "h/c.c": ("/*\n" + wrapped(texts["BSD-2-Clause"]) + "\n*/\nint main() {}", "BSD-2-Clause"),
        "h/d.txt": ("About\n\n" + grant + "\n\nand more", "MIT"),
        "h/e.txt": ("About\n\n" + wrapped(grant) + "\n\nand more", "MIT"),
        "h/f.txt": (wrapped("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"), "BSD-3-Clause"),
        "t/a": ("GNU GENERAL PUBLIC LICENSE", "GPL"),
        "t/b": ("   GNU GENERAL PUBLIC LICENSE\n     Version 3, 29 June 2007\n\nand more", "GPL-3.0"),
        "t/c": ("# MIT License\nand more", "MIT"),
        "t/d": ("License", None),
        "s/a": ("// SPDX-License-Identifier: GPL-3.0-or-later\nint x;", "GPL-3.0"),
        "s/b": ("/* SPDX-License-Identifier: (MIT OR Apache-2.0) */", "(MIT OR Apache-2.0)"),
        "s/c": ("# SPDX-License-Identifier: NONE", None),
    }
    rows = [(path, text) for path, (text, _) in files.items()] + [("GPL-3.0/src/x.py", "print(1)")]
    got = {r.path: r.licence for r in file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {path: licence for path, (_, licence) in files.items()} | {"GPL-3.0/src/x.py": "GPL-3.0"}


def test_url_rules_and_block_list(spark):
    rules = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/")]
    urls = [
        ("http://WWW.Example.com/en/1?q", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("http://m.example.com/en/#x", "m.example.com", "/en/", "example.com/en/", "block"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://spam.org/a://b", "spam.org", "/a://b", None, "block"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, u[0]) for i, u in enumerate(urls)], "page_id bigint, url string")
    blocked = spark.createDataFrame([("spam.org",), ("elsewhere.org",), (None,)], "host string")
    got = sorted(judge_urls(pages, rules, blocked).collect())
    assert [tuple(r)[1:] for r in got] == [u[1:] for u in urls]
    assert judge_urls(pages.limit(0), rules, blocked).collect() == []


def test_domains_cover_their_subdomains(spark):
    hosts = ["ads.org", "m.ads.org", "a.b.ads.org", "bads.org", "org", "ads.org.uk", "", None, "m.ads.org"]
    found = hosts_under(spark.createDataFrame([(h,) for h in hosts], "host string"), spark.createDataFrame([("Ads.org",), (None,)], "host string"))
    assert sorted(r.host for r in found.collect()) == ["a.b.ads.org", "ads.org", "m.ads.org"]


def test_block_list_decides_pages_without_a_rule(spark, tmp_path):
    # Made-up hosts, one of each category and two that are not listed.
    hosts = ["blog.adult-x.example.net", "m.free-bets.example.org", "cheap-pills.example.org", "ads-track.example.org", "www.spam-farm.example.net"]
    harmless = ["blog.example.net", "not-adult-x.example.org"]
    rows = [(i, f"https://{h}/de/page") for i, h in enumerate(hosts + harmless)]
    spark.createDataFrame(rows, "page_id bigint, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.host: (r.rule, r.verdict) for r in page_url_verdicts(spark, str(tmp_path)).collect()}
    assert got == {**dict.fromkeys(hosts, (None, "block")), **dict.fromkeys(harmless, (None, "allow"))}


def test_block_list_is_exact_for_every_host(spark):
    hosts = spark.range(20_000).select(F.concat(F.lit("h"), "id").alias("host"), (F.col("id") % 3 == 0).alias("listed"))
    listed = HostFilter(hosts.where("listed").select("host"), hosts.select("host"))
    assert hosts.where(listed.has(F.col("host")) != F.col("listed")).count() == 0


def test_hosts_split_over_several_filters(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MOST_KEYS", 150)
    # Repeated pages, and extra columns with the names of results.
    pages = spark.range(2_000).selectExpr("id AS page_id", "concat('http://h', id % 1000, '.org/x') AS url", "'other' AS host", "1 AS verdict")
    blocked = spark.range(0, 3_000, 3).selectExpr("concat('h', id, '.org') AS host")
    got = judge_urls(pages, [Rule("allow", "h3.org", "/")], blocked).collect()
    assert sorted(r.page_id for r in got) == list(range(2_000))
    assert all((r.verdict == "block") == (r.page_id % 1_000 % 3 == 0 and r.page_id % 1_000 != 3) for r in got)


def test_curve_visits_neighbours():
    for n, bits in ((2, 4), (3, 3), (4, 2)):
        points = np.array(list(itertools.product(range(1 << bits), repeat=n)))
        at = hilbert_index(points, bits)
        assert sorted(at) == list(range(len(points)))
        assert (np.abs(np.diff(points[np.argsort(at)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_gapless(odd_docs, no_docs):
    rows = odd_docs.select("doc_id", "lang", "source", F.length("text").alias("size"))
    got = curve_shards(rows, "doc_id", ["lang", "source", "size"], shards=4).collect()
    assert len(got) == odd_docs.count()
    sizes = {s: sorted(r.slot for r in got if r.shard == s) for s in range(4)}
    assert all(slots == list(range(len(slots))) and len(slots) in (3, 4) for slots in sizes.values())
    assert curve_shards(no_docs, "doc_id", ["lang", "n_chars"], shards=4).collect() == []
