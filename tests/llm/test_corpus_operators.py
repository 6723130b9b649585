"""Corpus operators against brute force, public libraries and exact round trips, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter, defaultdict
from urllib.parse import urljoin

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from graphshard.llm import (batches, byte_bpe, components, decontaminate, language_id, license_scan, line_dedup, near_dedup,
                            quality_rules, substring_dedup, url_filter, warc)

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORDS = [f"w{i}" for i in range(400)]


def prose(start: int, n: int) -> str:
    """Made-up text without repeats of its own."""
    return " ".join(WORDS[(start * 37 + i * (start % 7 + 1)) % 400] + str(start) for i in range(n))


SHARED = " ".join(f"shared{i}" for i in range(30))
# Made-up documents: nulls, empty and long texts, repeated rows, copies, near copies and a common passage.
TEXTS = [
    (1, prose(1, 60)), (2, prose(1, 60)), (3, prose(1, 60).replace("w37", "changed", 1)), (4, prose(2, 10) + "\n" + SHARED),
    (5, SHARED + "\t" + prose(3, 25)), (6, None), (7, ""), (8, " \n\t"), (9, "Ünï\x00 çødé \x0b\x1c 漢字 ok"), (10, "a b " * 3000),
    (11, prose(4, 2000)), (12, SHARED.upper()), (12, SHARED.upper()), (None, prose(5, 40)), (14, "one two three"), (15, "One, two three!"),
]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns whose names clash with those that the operators add or use.
    rows = [(i, t, "x", 1, "y") for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, version string, n_words int, notices string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_decontamination_matches_a_scan_of_all_windows(spark, docs, empty):
    items = [(1, SHARED), (1, SHARED), (2, "Three"), (3, None), (4, "..."), (None, " ".join(SHARED.split()[5:20]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        words = PLAIN.findall((text or "").lower())
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i:i + size])].add("null" if item is None else str(item))
    expected = []
    for doc, text in TEXTS:
        words, hit, found = PLAIN.findall((text or "").lower()), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if items_ := windows.get(tuple(words[i:i + size])):
                    hit |= {*range(i, i + size)}
                    found |= items_
        expected.append((doc, len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))
    for block_bytes in (1 << 20, 100):  # in one pass, and in several
        got = decontaminate.find_contamination(docs, benchmark, block_bytes=block_bytes).collect()
        assert Counter(map(str, expected)) == Counter(str((r.doc_id, r.n_words, r.n_hit, list(r.hit_items), r.contaminated)) for r in got)
    clean = decontaminate.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(not e[-1] for e in expected)
    cut = {r.doc_id: r.text for r in decontaminate.cut_contamination(docs, benchmark).collect()}
    assert cut[4] == prose(2, 10) + "\n" and cut[1] == prose(1, 60) and cut[6] is None
    assert decontaminate.find_contamination(empty, benchmark.where("false")).count() == 0


def test_substring_dedup_removes_every_window_that_stands_earlier(docs, empty):
    order, first = [(1 << 63 if i is None else i, SPACED.findall(t or "")) for i, t in TEXTS], {}
    for doc, words in sorted(order):
        for i in range(len(words) - 19):
            first.setdefault(tuple(words[i:i + 20]), (doc, i))
    expected = Counter()
    for (doc, words), (own, _) in zip(order, TEXTS):
        gone = {j for i in range(len(words) - 19) if first[tuple(words[i:i + 20])] < (doc, i) for j in range(i, i + 20)}
        expected[own, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    result = substring_dedup.remove_repeats(docs)
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in result.collect()) == expected
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_url_rules_and_aliases(spark):
    pages = [(1, "HTTP://Sub.Example.com/en/x"), (2, "http://www.example.com/en/x?ref=a"), (3, "https://a.net/es/1#top"), (4, "http://com"),
             (5, "no scheme"), (6, None), (7, "http://old.org/1"), (8, "http://m.old.org/1/"), (9, "http://both.org/2")]
    pages = spark.createDataFrame(pages, "page_id long, url string")
    links = spark.createDataFrame([("http://old.org/1", "https://a.net/es/1#top"), ("http://both.org/2", "https://a.net/es/1?x"),
                                   ("http://both.org/2", "http://ok.com/"), (None, "http://old.org/1")], "url string, target string")
    links = links.union(url_filter.page_links(pages.withColumn("html", pages.url)))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, links).collect()}
    assert got[1] == ("sub.example.com", "/en/x", "example.com/en/", "block")
    assert got[2] == ("www.example.com", "/en/x", "www.example.com/en/", "allow")
    assert got[3] == ("a.net", "/es/1", "net/es/", "block")
    assert got[4] == ("com", "", None, "allow")
    assert got[5] == got[6] == ("", "", None, "allow")
    assert got[7][2:] == got[8][2:] == (None, "block")  # an alias of a blocked page, and its mobile address
    assert got[9][2:] == (None, "allow")  # also an alias of an allowed one


def test_canonical_and_refresh_links(spark):
    html = """<link href='https://c.org/a' rel="canonical"><META http-equiv=refresh content="0; url=https://r.org/b">"""
    found = url_filter.page_links(spark.createDataFrame([("http://www.x.org/", html)], "url string, html string"))
    assert {("http://www.x.org/", t) for t in ("https://c.org/a", "https://r.org/b", "https://x.org")} <= {tuple(r) for r in found.collect()}


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (7, 7), (None, 3)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in (100, 101, 102)}


def test_near_duplicates(docs, empty):
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, 10: 10, 11: 11, 12: 12, 14: 14, 15: 14, None: None}
    assert sorted(r.doc_id or 0 for r in near_dedup.drop_near_duplicates(docs).collect()) == [0, 1, 4, 5, 6, 7, 8, 9, 10, 11, 12, 12, 14]
    assert near_dedup.near_duplicates(empty).count() == 0


def test_near_duplicates_keep_links_between_copies(spark):
    # Made-up families: a text, ten copies with one changed word, and a text that is only like the first copy.
    rows = []
    for family in range(6):
        words = [f"f{family}w{i}" for i in range(200)]
        copies = [[f"c{i}" if j == 15 + 17 * i else w for j, w in enumerate(words)] for i in range(10)]
        last = [f"d{j}" if j in (50, 90, 130, 180) else w for j, w in enumerate(copies[0])]
        rows += [(family * 100 + i, " ".join(text)) for i, text in enumerate([words, *copies, last])]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.class_id == r.doc_id // 100 * 100 for r in got) and len(got) == len(rows)


def test_near_duplicates_of_few_words(spark):
    # Made-up texts of eight words, and the same with one more.
    rows = [(i, " ".join(f"s{i % 20}w{j}" for j in range(8 + i // 20))) for i in range(40)]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 40 and all(r.class_id == r.doc_id % 20 for r in got)


def test_bpe_agrees_with_the_public_library_and_round_trips(docs):
    ranks = byte_bpe.default_ranks()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert list(r.token_ids) == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()
    long = "ab" * 20_000
    assert byte_bpe.merge(long.encode(), ranks) == library.encode_ordinary(long)


def test_text_statistics(docs):
    for r in quality_rules.text_statistics(docs).collect():
        text = r.text or ""
        words, repeated = SPACED.findall(text), set()
        counts = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        for i in range(len(words) - 7):
            if counts[tuple(words[i:i + 8])] > 1:
                repeated |= {*range(i, i + 8)}
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        assert (r.stats.n_words, r.stats.word_chars, r.stats.n_symbols, r.stats.n_dup_lines, r.stats.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_decision_list_learns_to_reject_symbols(spark):
    good, bad = [(i, prose(i, 30)) for i in range(60)], [(i, prose(i, 30).replace(" ", " ### ")) for i in range(100, 160)]
    docs = spark.createDataFrame([*good, *bad, (900, prose(9, 30)), (901, prose(8, 30).replace(" ", " ### "))], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in good + bad] + [(900, None)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.drop_low_quality(docs, labels).collect()}
    assert kept == {i for i, _ in good} | {900}
    assert quality_rules.drop_low_quality(docs, labels.where("false")).count() == docs.count()


def test_line_dedup_keeps_the_first_of_equal_and_similar_lines(spark, docs, empty):
    long = prose(11, 300)
    rows = [(3, "Same line, here.\nown three"), (1, "same LINE here\n\nown one\nsame line here"), (2, long), (4, long.replace("w10711", "other") + "\n--"), (5, None)]
    got = {r.doc_id: (r.text, r.n_lines_removed) for r in line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == ("same LINE here\n\nown one", 1) and got[3] == ("own three", 1)
    assert got[2] == (long, 0) and got[5] == (None, 0) and got[4][0].endswith("--")
    assert line_dedup.dedup_lines(docs).count() == len(TEXTS) and line_dedup.dedup_lines(empty).count() == 0


def test_line_dedup_finds_lines_with_one_changed_word(spark):
    # Made-up lines of 10 to 40 words, each with an edited copy in a later document.
    first = [[f"a{i}x{j}" for j in range(10 + i % 31)] for i in range(200)]
    copies = [[*words[:i % 9], "changed", *words[i % 9 + 1:]] for i, words in enumerate(first)]
    rows = [(i, " ".join(words)) for i, words in enumerate(first + copies)]
    got = {r.doc_id for r in line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("n_lines_removed = 1").collect()}
    assert not got & set(range(200)) and len(got) >= 0.98 * 200


def test_few_unwanted_rows_pass_the_filter_when_many_are_wanted(spark):
    docs = spark.range(1 << 20)
    got = batches.likely_rows(docs, docs.where("id % 2 = 0"), ["id"]).groupBy((F.col("id") % 2).alias("odd")).count()
    passed = {r.odd: r["count"] for r in got.collect()}
    assert passed[0] == 1 << 19 and passed.get(1, 0) < 1 << 14


def test_line_dedup_links_all_copies_of_one_line(spark):
    # Made-up: copies of one line, each with another word changed; two copies are unlike, the line is like each.
    words = [f"b{j}" for j in range(15)]
    rows = [(0, " ".join(words))] + [(i, " ".join([*words[:i % 15], f"new{i}", *words[i % 15 + 1:]])) for i in range(1, 301)]
    got = line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("n_lines_removed = 0").collect()
    assert [r.doc_id for r in got] == [0]


def test_language_network_on_held_out_text(spark):
    # Made-up languages: each has its own syllables.
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ein", "ung"], "cc": ["eau", "ille", "que"]}
    def text(lang, i):
        return " ".join(syllables[lang][(i * j + j) % 3] + syllables[lang][(i + j) % 3] for j in range(1, 30))
    rows = [(f"{text(lang, i)}", lang) for lang in syllables for i in range(80)]
    net = language_id.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    asked = spark.createDataFrame([(text(lang, i), lang) for lang in syllables for i in range(200, 230)] + [(None, "und"), ("", "und"), ("12 !", "und")], "text string, lang string")
    got = language_id.identify_languages(asked, net).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.95 * len(got) and all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in language_id.identify_languages(asked, None).collect()} == {"und"}


def test_archives_store_equal_payloads_once(spark, tmp_path):
    pages = [(1, "http://a/1", "<p>é\r\n\r\nx</p>"), (5, "http://a/5", "<p>é\r\n\r\nx</p>"), (2, None, None), (3, "http://a/3\r\n", ""), (4, "http://a/4", "WARC/1.1\r\n\r\n"), (None, "http://n", "")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/archive")
    got = {r.page_id: r for r in warc.read_archives(spark, f"{tmp_path}/archive").collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("revisit", 5), 5: ("response", None), 2: ("revisit", 3), 3: ("response", None), 4: ("response", None), None: ("response", None)}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert got[page_id].payload_bytes == len(payload)
        assert got[page_id].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert bytes(got[5].payload) == pages[1][2].encode() and got[1].payload is None


def test_links_are_resolved_like_a_browser_does(spark):
    page = "http://a.org/b/c/d.html?q=1#x"
    targets = ["https://e.org/f", "//e.org/f", "/f?g", "f", "./f", "../f", "../../../f", "..", ".", "?g=2", "f/../h/./i#j", "#top", "", "mailto:a@b.org", None]
    rows = [(i, page, t) for i, t in enumerate(targets)] + [(90, "http://a.org", "f"), (91, None, "f"), (92, "no address", "/f"), (93, None, "https://e.org/")]
    found = spark.createDataFrame(rows, "id int, url string, target string").select("id", url_filter.absolute_url(F.col("url"), F.col("target")).alias("to"))
    expected = [urljoin(page, t) if t and not t.startswith(("#", "mailto:")) else None for t in targets] + ["http://a.org/f", None, None, "https://e.org/"]
    assert [r.to for r in found.orderBy("id").collect()] == expected


def test_extra_columns_with_odd_names_pass_through(spark):
    odd = spark.createDataFrame([(1, prose(1, 60), "a", 2, 3, 4), (2, prose(2, 60), "b", 5, 6, 7)], "doc_id long, text string, `meta.url` string, _id int, _version int, _size int")
    expected = sorted(map(tuple, odd.collect()))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    benchmark = spark.createDataFrame([(1, "nothing alike")], "item_id long, text string")
    results = [quality_rules.drop_low_quality(odd, labels), line_dedup.dedup_lines(odd), near_dedup.drop_near_duplicates(odd), decontaminate.drop_contaminated(odd, benchmark),
               decontaminate.cut_contamination(odd, benchmark), substring_dedup.remove_repeats(odd)]
    ranks = byte_bpe.default_ranks()
    results.append(byte_bpe.decode(byte_bpe.encode(odd, ranks), ranks))
    for result in results:
        assert sorted(tuple(row)[:6] for row in result.collect()) == expected
    pages = odd.withColumnRenamed("text", "url")
    links = spark.createDataFrame([], "url string, target string")
    assert sorted(tuple(row)[:6] for row in url_filter.filter_urls(pages, links).collect()) == expected


def test_license_notices(spark, docs):
    text = f"{prose(1, 30)}\nReleased under the MIT license\nlicensed under CC BY-NC 4.0"
    rows = license_scan.scan_licenses(spark.createDataFrame([(1, text), (2, None), (3, "Licensed under the Apache License, Version 2.0.")], "id int, text string")).collect()
    assert [[(n.license, n.line) for n in r.notices] for r in rows] == [[("MIT", 2), ("CC-BY-NC-4.0", 3)], [], [("Apache-2.0", 1)]]
    assert all(not r.notices for r in license_scan.scan_licenses(docs).collect())


def test_license_texts_and_notices_within_lines(spark):
    texts = dict(license_scan.NOTICES[-8:])
    header = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."
    rows = [(f"{prose(1, 30)}\n{texts[name].strip()}", [(name, 2)]) for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0")]
    rows += [(f"{prose(1, 9)}\n{header}\n{prose(2, 9)}", [("GPL-3.0-or-later", 2)]), (f"{prose(1, 20)} Released under the MIT License. {prose(2, 20)}", [("MIT", 1)])]
    got = license_scan.scan_licenses(spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "id int, text string")).orderBy("id").collect()
    assert [[(n.license, n.line) for n in r.notices] for r in got] == [expected for _, expected in rows]


def test_license_passages_match_a_comparison_with_every_notice(spark, empty):
    notices = [n for n in license_scan.NOTICES if len(n[1]) < 600]
    pick = np.random.default_rng(5)
    texts = [None, "", "one", "\n\n", *(text for _, text in notices)]
    for _ in range(60):  # made-up texts around notices with some words changed, dropped or broken over lines
        parts = []
        for _, text in (notices[i] for i in pick.integers(0, len(notices), 2)):
            words = [w for w in text.split() if pick.random() > 0.04]
            words = ["changed" if pick.random() < 0.04 else w for w in words]
            parts += [prose(int(pick.integers(1, 9)), int(pick.integers(0, 12))), "\n" * int(pick.integers(0, 3)), *words[:5], "\n" * int(pick.integers(0, 2)), *words[5:]]
        texts.append(" ".join(parts))

    def best(text):
        """The highest score of any line or window of a notice's size, with any notice."""
        words = license_scan.notice_words(text or "")
        pairs, top = list(zip(words, words[1:])), 0
        for _, notice in notices:
            own = license_scan.notice_words(notice)
            size, own = len(own) - 1, set(zip(own, own[1:]))
            passages = [pairs[i:i + size] for i in range(len(pairs))]
            for line in (text or "").split("\n"):
                line = license_scan.notice_words(line)
                if len(line) - 1 <= 1.5 * size:
                    passages.append(list(zip(line, line[1:])))
            top = max([top, *(2 * len(own & set(p)) / (len(own) + len(set(p))) for p in passages)])
        return top

    rows = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).collect()
    expected = [best(text) for text in texts]
    assert sum(score >= 0.8 for score in expected) > 40
    for row in rows:
        found = max([n.score for n in row.notices], default=0)
        assert found == pytest.approx(expected[row.id] if expected[row.id] >= 0.8 else 0), row.text
    assert license_scan.scan_licenses(empty).count() == 0


def test_a_long_license_is_found_without_short_notices(spark):
    name, text = next(n for n in license_scan.NOTICES if n[0] == "GPL-2.0-only" and len(n[1]) > 5000)
    [row] = license_scan.scan_licenses(spark.createDataFrame([(f"{prose(1, 30)}\n{text}",)], "text string"), [(name, text)]).collect()
    assert [(n.license, n.line) for n in row.notices] == [(name, 2 + len(text) - len(text.lstrip("\n")))]


def test_short_pieces_merge_alike_side_by_side_and_alone():
    ranks = byte_bpe.default_ranks()
    rows = np.random.default_rng(3)
    pieces = [bytes(rows.choice(list(b" aeinorst\0\xff"), size).tolist()) for size in rows.integers(1, 64, 500)]
    pieces = [piece for piece in pieces if piece not in ranks]
    ids, counts = byte_bpe.merge_short(pieces, byte_bpe.PairRanks(ranks))
    alone = [byte_bpe.merge(piece, ranks) for piece in pieces]
    assert counts.tolist() == [len(a) for a in alone]
    assert ids.tolist() == [i for a in alone for i in a]
