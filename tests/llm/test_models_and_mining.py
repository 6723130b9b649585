"""Toxicity, token alignment and hard negatives against brute force and held-out texts, on small made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from graphshard.llm import hard_negatives, token_alignment, toxicity


def made_up_texts(n: int, seed: int) -> list[tuple[str, int]]:
    """Made-up chatter; a fifth of it has made-up insults."""
    random.seed(seed)
    out = []
    for _ in range(n):
        words = [random.choice("abcdefghij") + random.choice(["river", "stone", "cloud", "garden", "window"]) for _ in range(60)]
        toxic = int(random.random() < 0.2)
        for at in random.sample(range(60), 4 * toxic):
            words[at] = "zorgblat" + random.choice(["", "s", "ish"])
        out.append((" ".join(words), toxic))
    return out


def test_toxicity_is_learned_without_clean_examples(spark):
    known, fresh = made_up_texts(600, 1), made_up_texts(300, 2)
    texts = spark.createDataFrame(known, "text string, toxic int")
    confirmed = texts.where("toxic = 1").limit(60)
    # Copies and missing texts change nothing: different texts are drawn.
    model = toxicity.learn_toxicity(confirmed.union(confirmed), texts.union(spark.createDataFrame([(None, 0)], texts.schema)), prior=0.2)
    odd = [(None, 0), ("", 0), (" \n!", 0), ("stone " * 20000, 0)]
    rows = spark.createDataFrame([(t, y, "clash") for t, y in fresh + odd], "text string, toxic int, Score string")
    got = toxicity.score_toxicity(rows, model)
    assert got.columns == ["text", "toxic", "score", "predicted"]
    got = got.collect()
    assert len(got) == 304 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    assert np.mean([r.predicted == r.toxic for r in got]) > 0.97
    assert toxicity.score_toxicity(rows.where("false"), model).count() == 0
    assert toxicity.learn_toxicity(texts.where("false"), texts, 0.2) is None
    assert {r.predicted for r in toxicity.score_toxicity(rows, None).collect()} == {0}


def test_risk_estimate_needs_the_prior_of_unlabelled_texts():
    known = made_up_texts(400, 3)
    toxic = toxicity.features(pa.array([t for t, y in known if y]))
    everything = toxicity.features(pa.array([t for t, _ in known]))
    right, high = (toxicity.fit(toxic, everything, prior) for prior in (0.2, 0.9))
    owner, slots, amounts = everything
    share = [np.mean(np.bincount(owner, amounts * m.weights[slots], len(known)) + m.bias > 0) for m in (right, high)]
    assert abs(share[0] - 0.2) < 0.08 and share[1] > share[0]


@pytest.fixture(scope="module")
def vocabularies():
    return [open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_alignment_matches_the_tokenizer_libraries(spark, vocabularies):
    texts = ["The river, the stone.", "l'été 漢字 ½ \x01 ß", "", None, "  two  spaces \n\n", "<|endoftext|> <s>", "a" * 3000, "The river, the stone.", "x▁y"] + [t for t, _ in made_up_texts(20, 4)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, groups string").repartition(3)
    aligned = token_alignment.align_tokens(docs, *vocabularies)
    got = {r.doc_id: r for r in aligned.collect()}
    counted = {r.doc_id: (r.n_best, r.count_sum) for r in token_alignment.add_link_counts(aligned, token_alignment.link_counts(aligned)).collect()}

    a, b = Tokenizer.from_buffer(vocabularies[0]), SentencePieceProcessor(model_proto=vocabularies[1])
    a.encode_special_tokens = True
    counts, expected = Counter(), {}
    for i, text in enumerate(texts):
        ends, whole = [], (" " + (text or "")).encode()
        tokens = [], []
        if text:
            tokens = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        characters = token_alignment._byte_of_character()
        spelled = ([bytes(characters[c] for c in a.id_to_token(t)) for t in tokens[0]],
                   [bytes([int(b.id_to_piece(t)[3:5], 16)]) if b.is_byte(t) else b.id_to_piece(t).replace("▁", " ").encode() for t in tokens[1]])
        if not text or any(b"".join(s) != whole for s in spelled):
            tokens, spelled = ([], []), ([], [])
        for ids, parts in zip(tokens, spelled):
            ends.append(dict(zip(np.cumsum([len(p) for p in parts]).tolist(), ids)))
        common, start, groups = sorted(ends[0].keys() & ends[1].keys()), 0, []
        for end in common:
            groups.append("|".join(",".join(str(e[at]) for at in e if start < at <= end) for e in ends))
            start = end
        links = [(ends[0][e], ends[1][e]) for e in common]
        counts.update(links)
        expected[i] = (len(tokens[0]), len(tokens[1]), links, ";".join(groups))
    best = defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    for i, (n_a, n_b, links, groups) in expected.items():
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.groups, [*zip(r.links_a, r.links_b)]) == (n_a, n_b, len(links), groups, links)
        assert counted[i] == (sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
    assert expected[8][0] == 0 < expected[1][0]
    empty = token_alignment.align_tokens(docs.where("false"), *vocabularies)
    assert token_alignment.add_link_counts(empty, token_alignment.link_counts(empty)).count() == 0


def test_link_counts_come_in_blocks(spark, vocabularies, monkeypatch):
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(made_up_texts(20, 5))], "doc_id long, text string")
    aligned = token_alignment.align_tokens(docs, *vocabularies)
    counts = token_alignment.link_counts(aligned)
    rows = lambda: sorted((r.doc_id, r.n_best, r.count_sum) for r in token_alignment.add_link_counts(aligned, counts).collect())
    at_once = rows()
    monkeypatch.setattr(token_alignment, "_PAIRS", max(counts.count() // 3, 1))
    assert rows() == at_once


def brute_negatives(items, anchors, positives=5, negatives=10):
    out = set()
    for anchor, label, vector in items:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, same) for i, same, v in items)
        chosen = [(-s, i) for s, i, l in scored if l == label and i != anchor][:positives]
        for best, positive in chosen:
            near = [(-s, i) for s, i, l in scored if l != label and 30 * best <= -100 * s <= 90 * best][:negatives]
            out |= {(anchor, positive, k + 1, i, best, s) for k, (s, i) in enumerate(near)}
    return out


def test_hard_negatives_match_a_full_ranking(spark):
    random.seed(6)
    vector = lambda spread: [random.randint(-spread, spread) for _ in range(4)]
    # Small numbers give ties and scores of zero; a third of the rows are one and the same vector.
    items = [(i, random.randint(0, 2), [1, 0, 2, 1] if i % 3 == 0 else vector(2 + i % 5)) for i in range(300)]
    odd = [(900, None, [1, 1, 1, 1]), (901, 1, None), (902, 1, [1, None, 1, 1]), (None, 1, [1, 1, 1, 1])]
    rows = spark.createDataFrame([(*r, 1) for r in items + odd], "vec_id long, label int, embedding array<long>, anchor_id int").repartition(5)
    expected = brute_negatives(items, {i for i in range(0, 300, 10)})
    for block in (1 << 14, 7):
        got = [tuple(r) for r in hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 10 == 0, block=block).collect()]
        assert len(got) == len(expected) and set(got) == expected
    assert hard_negatives.mine_hard_negatives(rows.where("false"), F.lit(True)).count() == 0


def test_large_components_are_multiplied_exactly():
    a = np.array([[(1 << 30) + 1, 3]])
    assert hard_negatives.inner_products(a, a)[0, 0] == ((1 << 30) + 1) ** 2 + 9


def test_components_are_rounded_down(spark):
    rows = spark.createDataFrame([(1, [0.5, -0.001]), (2, [float("nan"), 1.0]), (3, [float("inf"), 1.0]), (4, [None, 1.0]), (5, None)], "i int, v array<float>")
    got = {r.i: r.w for r in rows.select("i", hard_negatives.whole_components("v").alias("w")).collect()}
    assert got == {1: [128, -1], 2: None, 3: None, 4: None, 5: None}
