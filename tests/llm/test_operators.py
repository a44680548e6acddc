"""The text operators against plain Python versions, on small made-up documents with odd rows among them."""

from __future__ import annotations

import math
import random
import re
import sys
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).resolve().parent))
import brute_force

from tidemark.llm import (
    decontamination,
    language_model,
    license_scan,
    line_dedup,
    mixing,
    pseudonyms,
    quality_rules,
    simhash,
    substring_dedup,
    url_filter,
)

C = F.col
SCHEMA = "doc_id long, text string, source string, ledger string, shard long, row long, key string, size long"
ITEMS = [(1, "The quick brown fox jumps over the lazy dog near the old river bank"), (2, "Short item"), (3, None), (4, " !? "), (2, "Short item")]


def made_up():
    """Random texts with copies, near copies, shared passages, notices and every kind of empty text."""
    rng = random.Random(3)
    words = ["the", "of", "and", *("".join(rng.choices("abcdeéß", k=rng.randint(2, 8))) for _ in range(300))]
    texts = [" ".join(rng.choices(words, k=rng.randint(5, 200))) for _ in range(40)]
    texts += texts[:5] + [t.replace(" the ", " THE\t", 2) for t in texts[:8]] + [t + " more" for t in texts[5:9]]
    texts += [texts[1][:150] + "\n" + texts[2][20:200] + "\n" + texts[1][:150]]
    texts += ["x " + ITEMS[0][1].upper() + " y", "fox jumps over the quick brown lazy dog near the old river bank the", "a short item."]
    texts += ["Released under the MIT License.\nLicensed under CC BY-NC 4.0.", "under the mit license under the MIT license"]
    texts += [None, "", " \n\t ", "one", "$$$ ###", "é" * 60, "word " * 4000, "z" * 3000, "a b c " * 30]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 4}" if i % 9 else None, "x", 1, 2, "k", 3) for i, t in made_up()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """Repeated rows, repeated and missing ids, and a row without any value."""
    rows = [(1, "a b c"), (1, "a b c"), (2, "a b c"), (None, "a b c"), (None, None), (3, None)]
    return spark.createDataFrame([(i, t, None, None, None, None, None, None) for i, t in rows], SCHEMA)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def run_all(df, items, rules):
    """Every operator on one table: the number of rows that come back."""
    index = decontamination.build_index(df)
    return {
        "licenses": license_scan.scan(df).count(),
        "overlap": decontamination.search(index, items).count(),
        "mixture": mixing.mix(df, F.length("text"), F.lit(1)).count(),
        "pseudonyms": pseudonyms.pseudonymise(df, "k").count(),
        "simhash": simhash.near_duplicates(df).count(),
        "scores": language_model.score(df, C("doc_id") == 2).count(),
        "passages": substring_dedup.remove_repeated_passages(df).count(),
        "quality": quality_rules.ledger(df).count(),
        "lines": line_dedup.remove_repeated_units(df).count(),
        "urls": url_filter.judge(df, rules, url="text").count(),
    }


def test_odd_and_empty_tables(spark, odd):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    rules = spark.createDataFrame([("com", "/", "block")], "host string, path string, verdict string")
    assert set(run_all(odd, items, rules).values()) == {6}
    assert set(run_all(odd.limit(0), items.limit(0), rules.limit(0)).values()) == {0}


def test_quality_rules(docs):
    found = quality_rules.ledger(docs)
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = found.select("doc_id", *[f"ledger.{m}" for m in measures], ~quality_rules.passes("length-and-repetition"))
    assert rows_of(got) == sorted([(i, *brute_force.quality(t)) for i, t in made_up()], key=repr)
    counts = {r.rule: (r.failing, r.only_this_rule) for r in quality_rules.ablation(found, "all-rules").collect()}
    masks = [r[0] for r in found.select("ledger.failures").collect()]
    assert counts["symbol_heavy"] == (sum(m >> 2 & 1 for m in masks), sum(m == 4 for m in masks))


def test_quality_weight_follows_quality_not_length(spark):
    def words(n):
        return " ".join(f"w{i}" for i in range(n))

    texts = [words(60), words(3000), "same words again " * 500, words(60) + " #" * 3, "\n".join(["one line", "one line", words(60)]), "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.weight for r in quality_rules.ledger(df).select("doc_id", quality_rules.weight().alias("weight")).collect()}
    assert found[0] == found[1] == found[5] == found[6] == 2
    assert found[2] == pytest.approx(0.2) and 0.2 < found[3] < 2 and 0.2 < found[4] < 2


def test_near_duplicates(docs):
    want = brute_force.components([(i, brute_force.simhash(t)) for i, t in made_up()])
    got = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.fp % (1 << 64), r.component_id) for r in got) == sorted(want)


def test_links_of_crowded_keys(spark, monkeypatch):
    # Blocks of three fingerprints make nearly every key crowded.
    monkeypatch.setattr(simhash, "BLOCK", 3)
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(4)]
    prints = {b ^ sum(1 << p for p in rng.sample(range(64), rng.randint(0, 5))) for b in base for _ in range(25)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.links(spark.createDataFrame(signed, "fp long"), 4).collect()
    parent = {p: p for p in prints}

    def find(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a, b in links:
        a, b = a % (1 << 64), b % (1 << 64)
        parent[max(find(a), find(b))] = min(find(a), find(b))
    groups = {c: {p for _, p, x in want if x == c} for want in [brute_force.components([(p, p) for p in prints])] for _, _, c in want}
    assert sorted(map(sorted, groups.values())) == sorted(sorted(p for p in prints if find(p) == r) for r in prints if find(r) == r)


def test_benchmark_overlap(spark, docs):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    index = decontamination.build_index(docs)
    found = {r.doc_id: r for r in decontamination.search(index, items).collect()}
    for i, n_words, n_hit, n_items, _, _ in brute_force.overlap(made_up(), ITEMS):
        assert (found[i].n_words, found[i].n_hit, len(found[i]["items"])) == (n_words, n_hit, n_items)
    shuffled = next(i for i, t in made_up() if t and t.startswith("fox jumps"))
    assert found[shuffled].n_hit == 0 and found[shuffled].near_items == [1]


@pytest.mark.parametrize("words", [2_000_000, 5])
def test_benchmark_item_without_an_id(spark, monkeypatch, words):
    monkeypatch.setattr(decontamination, "QUERY_WORDS", words)
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"so {passage} eleven"), (2, "a short item"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(None, passage), (None, None), (7, "short item")], "item_id long, text string")
    found = decontamination.search(decontamination.build_index(docs), items).collect()
    assert {r.doc_id: (r.n_hit, r["items"]) for r in found} == {1: (10, []), 2: (2, [7]), 3: (0, [])}


def test_benchmark_in_several_passes(spark, docs, monkeypatch):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    index = decontamination.build_index(docs)
    once = decontamination.search(index, items).select("doc_id", "n_hit", "spans", F.array_sort("items"))
    monkeypatch.setattr(decontamination, "QUERY_WORDS", 5)
    index = index.repartition(100)  # row numbers of late partitions are very large
    assert rows_of(once) == rows_of(decontamination.search(index, items).select("doc_id", "n_hit", "spans", F.array_sort("items")))


def test_index_is_written_and_read_a_few_shards_at_a_time(spark):
    docs = spark.range(0, 8, 1, 1).select(C("id").alias("doc_id"), F.repeat(F.lit("word "), 1_000_000).alias("text"))
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in decontamination.build_index(docs).inputFiles()]
    groups = [m.row_group(i) for m in files for i in range(m.num_row_groups)]
    assert sum(g.num_rows for g in groups) == 8
    assert max(g.total_byte_size for g in groups) < 2 * decontamination.GROUP_BYTES


def test_suffixes_are_sorted_without_copies_of_their_bytes():
    words = np.zeros((200_000, 7), np.uint64)
    words[:, 6] = np.arange(len(words)) // 2
    tracemalloc.start()
    label = substring_dedup.equal_suffixes(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (label[::2] == label[1::2]).all() and len(set(label.tolist())) == len(words) // 2
    assert peak < 2.5 * words.nbytes


def test_mixture_meets_its_targets(docs):
    size = F.size(F.split("text", " "))
    got = mixing.mix(docs.withColumn("source", F.when(C("doc_id") < 30, "big").otherwise(C("source"))), size, F.lit(1)).collect()
    assert rows_of(mixing.mix(docs, size, F.lit(1))) == rows_of(mixing.mix(docs.repartition(7), size, F.lit(1)))
    for target in {r.target for r in got}:
        of_source = [r for r in got if r.target == target]
        assert abs(sum(r.taken for r in of_source) - target * len({r.source_size for r in of_source})) <= len(of_source)
    assert all(0 <= r.taken <= 3 * r["size"] for r in got)


def test_targets_stop_at_three_epochs(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 890)], "source string, source_size long")
    weight = F.element_at(F.create_map(F.lit("a"), F.lit(5.0), F.lit("b"), F.lit(2.0), F.lit("c"), F.lit(1.0)), C("source"))
    assert {r.source: round(r.target, 6) for r in mixing.targets(sizes, weight).collect()} == {"a": 30, "b": 300, "c": 670}


def test_pseudonyms_round_trip(spark):
    # Made-up personal data.
    text = (
        "Call +1 (664) 555-8578 or 664-555-8578, pay 4088495698897153 or 4088 4956 9889 7153, born 1980-02-29 or 29.02.1980 or "
        "12/25/1999, at 63.237.214.181, write to difd.14@mail3.example.com, IBAN DE89 3704 0044 0532 0130 00, SSN 123-45-6789, "
        "+44 20 7946 0958, password=b7db7aa4a5fcc783; version 4.0, 999.1.1.1, 1234567890123456, 2023-02-30 stay"
    )
    df = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    moved = pseudonyms.pseudonymise(df, "secret")
    new = {r.doc_id: r for r in moved.collect()}
    assert new[2].text is None and new[3].text == "" and sum(new[1].replaced.values()) == 13
    assert rows_of(pseudonyms.pseudonymise(moved, "secret", back=True).select("doc_id", "text")) == rows_of(df)
    a = new[1].text
    assert re.sub(r"[A-Za-z]", "a", re.sub(r"\d", "9", re.sub(r"(\d+\.){3}\d+", "ip", a))) == re.sub(
        r"[A-Za-z]", "a", re.sub(r"\d", "9", re.sub(r"(\d+\.){3}\d+", "ip", text))
    )
    cards = re.findall(r"pay (\d{16}) or (\d{4} \d{4} \d{4} \d{4})", a)[0]
    assert cards[0] == cards[1].replace(" ", "") != "4088495698897153" and pseudonyms.luhn_digit(cards[0][:-1]) == cards[0][-1]
    assert a.endswith("; version 4.0, 999.1.1.1, 1234567890123456, 2023-02-30 stay")


def test_values_after_other_numbers():
    # Made-up personal data.
    texts = {
        "Springfield, IL 62704 217-555-1234": {"phone": 1},
        "id 12345 123-45-6789": {"social_security": 1},
        "id 12345 1980-02-29 x": {"date": 1},
        "4088 4956 9889 7153 217-555-1234": {"card": 1, "phone": 1},
        "4088495698897153 63.237.214.181": {"card": 1, "address": 1},
        "AB12 4088495698897153": {"card": 1},
    }
    for text, kinds in texts.items():
        new, found = pseudonyms.Pseudonyms(b"k").replace(text)
        assert found == kinds and pseudonyms.Pseudonyms(b"k", back=True).replace(new) == (text, kinds)


def test_long_credentials_are_replaced_to_their_end():
    # A made-up token, not a real credential.
    value = "".join(random.Random(4).choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJ0123456789", k=900))
    text = f"token={value} end"
    new, found = pseudonyms.Pseudonyms(b"k").replace(text)
    assert found == {"credential": 1} and new.endswith(" end") and len(new) == len(text)
    assert all(value[i : i + 12] not in new for i in range(len(value) - 11))
    assert pseudonyms.Pseudonyms(b"k", back=True).replace(new)[0] == text


def test_accounts_with_letters_and_short_dates():
    # Made-up personal data; the account numbers are the usual published examples.
    accounts = ["GB29 NWBK 6016 1331 9268 19", "NL91ABNA0417164300", "IT60 X054 2811 1010 0000 0123 456", "IE29AIBK93115212345678", "DE89 3704 0044 0532 0130 00"]
    dates = ["3/5/1985", "15-03-1985", "5/25/1985", "3.12.1985", "13/5/1985", "3/05/1985", "29.02.1980", "12/25/1999"]
    for kind, values in {"iban": accounts, "date": dates}.items():
        for value in values:
            for text in (value, f"is {value} AND 12 more"):
                new, found = pseudonyms.Pseudonyms(b"k").replace(text)
                assert found == {kind: 1} and value not in new and len(new) == len(text)
                assert pseudonyms.Pseudonyms(b"k", back=True).replace(new) == (text, found)


def test_one_pseudonym_however_a_value_is_written():
    # Made-up personal data.
    groups = [
        ["664-555-8578", "+16645558578", "6645558578", "+1 (664) 555-8578", "1-664-555-8578", "664.555.8578", "(664)555-8578"],
        ["123-45-6789", "123 45 6789"],
        ["4088495698897153", "4088 4956 9889 7153", "4088-4956-9889-7153"],
    ]
    p = pseudonyms.Pseudonyms(b"k")
    for group in groups:
        new = {re.sub(r"\D", "", p.replace(f"is {value}, ok")[0])[-10:] for value in group}
        assert len(new) == 1 and not new & {re.sub(r"\D", "", value)[-10:] for value in group}
        for value in group:
            moved, found = p.replace(f"is {value}, ok")
            assert len(found) == 1 and pseudonyms.Pseudonyms(b"k", back=True).replace(moved) == (f"is {value}, ok", found)
    for day, written in {(1985, 5, 3): ["1985-05-03", "3/5/1985", "03/05/1985", "3.05.1985", "3-5-1985"], (1999, 12, 25): ["1999-12-25", "25.12.1999", "12/25/1999"],
                         (2001, 11, 10): ["2001-11-10", "10/11/2001"], (1980, 2, 29): ["1980-02-29", "2/29/1980", "02/29/1980", "29.2.1980"]}.items():
        moved = set()
        for value in written:
            new, found = p.replace(value)
            assert found == {"date": 1} and len(new) == len(value) and pseudonyms.Pseudonyms(b"k", back=True).replace(new) == (value, found)
            a, b, c = map(int, re.split(r"[-/.]", new))
            moved.add((a, b, c) if a > 99 else (c, a, b) if b > 12 else (c, b, a))
        assert len(moved) == 1 and day not in moved


def test_feistel_is_a_permutation():
    p = pseudonyms.Permutation(b"k")
    for size in (1, 2, 7, 100, 997):
        moved = [p.apply("x", i, size) for i in range(size)]
        assert sorted(moved) == list(range(size)) and [p.apply("x", m, size, back=True) for m in moved] == list(range(size))


def test_repeated_passages(docs):
    got = substring_dedup.remove_repeated_passages(docs).select(
        "doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["length"]), F.size("removed"), "kept_sha256"
    )
    assert rows_of(got) == sorted(brute_force.passages(made_up()), key=repr)


def test_repeated_passages_of_crowded_anchors(spark):
    rng = random.Random(12)
    common = "".join(rng.choices("abcdefgh ", k=70))
    texts = ["".join(rng.choices("xyz ", k=rng.randint(0, 40))) + common[rng.randint(0, 9) :] + rng.choice("xyz") * 30 for _ in range(200)]
    rows = [*enumerate(texts + ["-" * 100_000, "+" + "-" * 3000 + "+", "=" * 49, "ab" * 900])]
    rng.shuffle(rows)
    stretches = [substring_dedup.Anchors(50).stretches(t.encode()) for t in ("-" * 100_000, "ab" * 900)]
    assert stretches[0].shape[1] < 100_000 / 30 and stretches[1].shape[1] < 1800 / 30

    want = {r[0]: r for r in brute_force.passages(rows)}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
        found = substring_dedup.remove_repeated_passages(df, crowd=3).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    got = {r.doc_id: (r.doc_id, r.n_bytes, sum(s.length for s in r.removed), len(r.removed), r.kept_sha256) for r in found}
    assert got == want


def test_one_id_with_two_texts_loses_no_passage(spark):
    rng = random.Random(4)
    a, b, c = ("".join(rng.choices("abcdefgh ", k=120)) for _ in range(3))
    rows = [(1, a), (2, b + a), (2, c), (2, c), (2, ""), (3, c + "!"), (None, a)]
    found = substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.kept.decode()) for r in found) == sorted([(1, a), (2, b), (2, c), (2, c), (2, ""), (3, "!"), (0, a)])


def test_repeated_passages_in_parts(docs, monkeypatch):
    monkeypatch.setattr(substring_dedup, "PART", 100)
    anchors = substring_dedup.Anchors(50)
    for text in (b"", b"x" * 49, b"abc" * 200, bytes(range(256)) * 3):
        first, count = anchors.stretches(text)[2:].astype(int)
        assert [s for a, n in zip(first, count, strict=True) for s in range(a, a + n)] == list(range(max(0, len(text) - 49)))


def test_license_scan(docs):
    found = {r.doc_id: r for r in license_scan.scan(docs).collect()}
    for i, t in made_up():
        n, places = brute_force.phrase_places(t, license_scan.PHRASES)
        r = found[i]
        assert (r.n_words, r.n_base) == (n, len(places))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        best = {}
        for line in (t or "").split("\n"):
            words = license_scan._template_words(line)
            for template, label in license_scan.TEMPLATES:
                own = license_scan._template_words(template)
                share = len(own & words) / len(own)
                if share >= 0.9:
                    best[label] = max(share, best.get(label, 0))
        assert r.labels == sorted(set(best) | {label for _, label in places})
        assert r.score == (1.0 if places else max(best.values(), default=0.0))


def test_wrapped_license_notices(spark):
    texts = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
        'of this software and associated documentation files (the "Software"), to deal',
        "bsd": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
        "gpl": "# you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the",
        "": "Permission is granted.\n" + "Any person may copy this software free of charge.\n" * 9,
    }
    rows = [(label, f"{'some words before ' * 50}\n{text}\n{'and after ' * 50}") for label, text in texts.items()]
    rows += [(label, text) for label, text in texts.items()]
    found = license_scan.scan(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(found) == 8 and all(r.labels == [r.doc_id] * bool(r.doc_id) for r in found)


def test_similar_licenses_are_told_apart(spark):
    def cc(kind):
        return f"Licensed under a Creative Commons Attribution{kind} 4.0 International License."

    def gnu(kind):
        return f"redistribute it and/or modify it under the terms of the GNU {kind}General Public License as published by"

    texts = [
        (cc(""), "cc-by"),
        (cc("-NonCommercial"), "cc-by-nc"),
        (cc("-Non-Commercial"), "cc-by-nc"),
        (cc("-ShareAlike"), "cc-by-sa"),
        (cc("-NonCommercial-ShareAlike"), "cc-by-nc-sa"),
        (f"{cc('-NonCommercial')} {cc('-NonCommercial')}", "cc-by-nc"),
        (f"{cc('')} {cc('-NonCommercial')}", "cc-by,cc-by-nc"),
        (f"{cc('-NonCommercial')}\n{cc('')}", "cc-by,cc-by-nc"),
        (gnu(""), "gpl"),
        (gnu("Lesser "), "lgpl"),
        (gnu("Affero "), "agpl"),
        ("Subject to the terms of the Mozilla Public License, v. 2.0", "mpl-2"),
        ("Subject to the terms of the Eclipse Public License, v. 2.0", ""),
    ]
    rows = [(i, text) for i, (text, _) in enumerate(texts)]
    found = license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: ",".join(r.labels) for r in found} == {i: labels for i, (_, labels) in enumerate(texts)}


def test_url_filter(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("a.net", "", "block")]
    urls = ["http://EXAMPLE.com/en/1?x#y", "https://www.example.com/en/", "http://example.com", "x://b.net/es/1", "http://notexample.com/en/", "http://a.net?q",
            "http://xa.net/es", None, "", "example.com/en/", "http:///en/", "http://com/", "a://b://example.com/en/", "http://example.com/EN/", "http://www.example.com/en/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate([*urls, urls[0]])], "page_id long, url string, rule string")
    got = url_filter.judge(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    want = [(i, *brute_force.verdict(u, rules)) for i, u in enumerate([*urls, urls[0]])]
    assert rows_of(got.select("page_id", "host", "path", "rule", "verdict")) == sorted(want, key=repr)


def without_repeats(texts, end, least):
    """Every text without its repeated units, where ``least`` words of them stand in a row."""
    seen, want = set(), []
    for i, text in texts:
        pieces = [p for p in re.split(f"(?<=\x00)", re.sub(f"({end})", "\\1\x00", text or "")) if p]
        pieces = [p.rstrip("\x00") for p in pieces]
        keys = [tuple(re.findall(brute_force.WORD, brute_force.lower(p))) for p in pieces]
        repeated = []
        for key in keys:
            repeated.append(key in seen if key else None)
            seen |= {key} if key else set()
        kept, at = "", 0
        while at < len(pieces):
            stop = at
            while repeated[at] and stop < len(pieces) and repeated[stop] is not False:
                stop += 1
            if sum(map(len, keys[at:stop])) < least or stop == at:
                stop = max(stop, at + 1)
                kept += "".join(pieces[at:stop])
            at = stop
        want.append((i, None if text is None else kept))
    return sorted(want, key=repr)


@pytest.mark.parametrize(("end", "least"), [(line_dedup.LINES, 1), (line_dedup.SENTENCES, 1), (line_dedup.SENTENCES, 15)])
def test_repeated_units(spark, docs, end, least):
    found = line_dedup.remove_repeated_units(docs, end, least)
    assert rows_of(found.select("doc_id", "text")) == without_repeats(made_up(), end, least)
    texts = dict(made_up())
    for r in found.collect():
        left, at = "", 0
        for s in r.removed:
            left, at = left + texts[r.doc_id][at : s.start], s.start + s.length
        assert r.text is None or left + texts[r.doc_id][at:] == r.text


def test_repeated_passage_inside_a_line(spark):
    rng = random.Random(8)
    sentences = [" ".join(rng.choices("abcdefgh", k=12)) + rng.choice(".!?") for _ in range(40)]
    passage = " ".join(sentences[:5])
    texts = [f"Hello. {passage} {sentences[6]}", f"{sentences[7]} {passage}  {sentences[8]} Hello. {sentences[9]}"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in line_dedup.remove_repeated_units(df).collect()}
    assert found[0].text == texts[0]
    assert found[1].text == f"{sentences[7]} {sentences[8]} Hello. {sentences[9]}"
    assert [texts[1][s.start : s.start + s.length] for s in found[1].removed] == [f"{passage}  "]


def test_one_id_with_two_texts_loses_no_unit(spark):
    rows = [(1, "only here\nboth have this"), (1, "both have this\nand this one too"), (1, "x\n" * 50_000), (2, "both have this")]
    found = line_dedup.remove_repeated_units(spark.createDataFrame(rows, "doc_id long, text string"), line_dedup.LINES, 1).collect()
    left = [r.text for r in found]
    assert "".join(left).count("both have this") == "".join(left).count("only here") == "".join(left).count("and this one too") == 1
    assert "".join(left).count("x") == 1


def test_text_scores(docs):
    held_out = F.crc32(F.encode(C("doc_id").cast("string"), "utf-8")) % 7 == 2
    found = {r.doc_id: r for r in language_model.score(docs, held_out).collect()}
    for i, held, tokens, known, total, base in brute_force.unigram(made_up()):
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held, tokens, known, total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_model_beats_word_counts_on_held_out_texts(spark):
    # Two made-up languages: the word before tells which words can follow.
    rng = random.Random(2)
    tongues = [[f"{c}{i}{c}" for i in range(200)] for c in "xy"]
    rows = [(i, " ".join(rng.choices(tongues[i % 2], k=60))) for i in range(2000)]
    df = language_model.score(spark.createDataFrame(rows, "doc_id long, text string"), C("doc_id") % 10 < 2).filter("held_out")
    base, score = df.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.95 * base


def test_probabilities_add_up_to_one(spark, monkeypatch):
    rng = random.Random(6)
    texts = [" ".join(f"{c}{int(rng.expovariate(0.02))}" for c in rng.choices("ab", k=80)) for _ in range(60)]
    seen = Counter(w for t in texts for w in t.split())
    asked = [*seen, "never7", "never8"]
    models = []
    train = language_model.train
    monkeypatch.setattr(language_model, "train", lambda *x: models.append(train(*x)) or models[-1])
    monkeypatch.setattr(language_model, "VOCABULARY", 2)
    rows = [(-1 - i, t) for i, t in enumerate(texts)] + list(enumerate(asked))
    found = language_model.score(spark.createDataFrame(rows, "doc_id long, text string"), C("doc_id") >= 0)
    found = {r.doc_id: r.score for r in found.collect()}
    model, units = models[0], np.arange(len(models[0].bias))
    for unit in units:
        assert (10 ** model.log10(np.full(len(units), unit), units)).sum() == pytest.approx(1, abs=1e-5)
    # Inside a class, each known word has its count and one as a share, and all unknown ones together have one.
    vocabulary, end = len(units) - language_model.ENDINGS - 1, units[-1]
    assert 0 < vocabulary < len(seen) / 2
    common = sorted(seen, key=lambda w: (-seen[w], w))[:vocabulary]
    classes = {w: int(language_model.endings(pa.array([w]))[0]) for w in asked}
    shares = Counter()
    for w in seen.keys() - set(common):
        shares[classes[w]] += seen[w] + 1
    for i, w in enumerate(asked):
        unit = common.index(w) if w in common else vocabulary + classes[w]
        share = 1 if w in common else (seen[w] + 1) / (shares[classes[w]] + 1)
        want = model.log10(np.array([end, unit]), np.array([unit, end])).sum() + math.log10(share)
        assert found[i] == pytest.approx(want, abs=1e-5)


def test_long_texts_score_the_same_in_pieces(docs, monkeypatch):
    whole = language_model.score(docs, C("doc_id") % 7 == 2).collect()
    monkeypatch.setattr(language_model, "TEXT_AT_ONCE", 200)
    monkeypatch.setattr(language_model, "PAIRS_AT_ONCE", 50)
    pieces = {r.doc_id: r for r in language_model.score(docs, C("doc_id") % 7 == 2).collect()}
    for r in whole:
        p = pieces[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (p.n_tokens, p.n_known, p.train_tokens)
        assert (p.base_score, p.score) == (pytest.approx(r.base_score), pytest.approx(r.score, rel=1e-3))


def test_model_learns_from_single_words(spark):
    # Made-up pairs: each word has one that follows it half of the time, which no ending tells.
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) + "xy" for _ in range(60)]

    def text():
        out = [rng.randrange(60)]
        while len(out) < 80:
            out.append((out[-1] + 7) % 60 if rng.random() < 0.8 else rng.randrange(60))
        return " ".join(words[i] for i in out)

    df = spark.createDataFrame([(i, text()) for i in range(1500)], "doc_id long, text string")
    found = language_model.score(df, C("doc_id") % 10 < 2).filter("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert found[1] > 0.8 * found[0]
