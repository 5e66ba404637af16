"""Corpus operations on small made-up texts, against brute-force answers."""

import collections
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from seatwise.llm import licences, mixing, repeated_spans, token_files, toxicity, url_filter, vector_dedup
from seatwise.llm.decontamination import decontaminate, find_passages
from seatwise.llm.minhash_dedup import near_duplicates
from seatwise.llm.pretokens import Encoder
from seatwise.llm.token_counts import edited_token_counts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def text(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}é" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, shared passages, and odd rows with a clashing extra column."""
    rng = random.Random(3)
    base, passage = text(rng, 120), text(rng, 60)
    rows = [base, base, *(base.replace(f"w{k}é", "other", 1) for k in range(0, 90, 9)), text(rng, 30) + " " + passage, passage + " " + text(rng, 40)]
    rows += [text(rng, 50) for _ in range(10)] + [None, "", " \n ", "short text", "Short  text", "tick " * 300, text(rng, 20_000, 10**6), "don't 'S 中文 😀 <|endoftext|>"]
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, i) for i, t in enumerate(rows)], "doc_id long, text string, source string, _place long").repartition(3)


def test_near_duplicates_match_all_pairs(spark, docs):
    sets = {}
    for r in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())
        sets[r.doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                    group[a] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_repeated_ids_lose_copies_but_no_text_of_their_own(spark):
    rng = random.Random(6)
    a, b, c = (text(rng, 60) for _ in range(3))
    rows = [(1, a), (1, a), (2, a), (2, b), (3, c), (3, c), (3, c), (4, b), (5, None)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect())) == [(1, a), (2, b), (3, c), (5, None)]


def test_passages_are_found_in_one_pass_or_many_and_cut_out(spark, docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    items = [(1, " ".join(texts[12].split()[40:60])), (2, "SHORT text"), (None, "tick tick"), (3, None), (3, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc.doc_id: r for r in find_passages(docs, benchmark).collect()}
    assert found[12].runs == [40, 60] and found[12]["items"] == ["1"] and found[13].n_hit == 20
    assert found[27].n_hit == found[27].n_words == 2 and found[29].n_hit == 300 and found[29]["items"] == []
    again = {r.doc.doc_id: r for r in find_passages(docs, benchmark, windows_per_pass=3).collect()}
    assert again == found
    cut = {r.doc_id: r.text for r in decontaminate(docs, benchmark).collect()}
    assert cut[12].split() == texts[12].split()[:40] + texts[12].split()[60:] and cut[0] == texts[0] and cut[24] is None
    assert decontaminate(docs, benchmark, whole_documents=True).count() == sum(not r.n_hit for r in found.values())
    assert decontaminate(docs, benchmark.limit(0)).count() == len(texts)


def test_repeated_spans_match_a_count_of_all_strings(spark, docs, monkeypatch):
    data = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    count = collections.Counter(d[p : p + 100] for d in data.values() for p in range(len(d) - 99))
    wanted = {}
    for i, d in data.items():
        gone = np.zeros(len(d) + 1, bool)
        for p in range(len(d) - 99):
            if count[d[p : p + 100]] > 1:
                gone[p : p + 100] = True
        wanted[i] = bytes(b for b, g in zip(d, gone) if not g)
    for runs in (500, 2):  # one shard for each anchor, then several
        monkeypatch.setattr(repeated_spans, "SHARD_RUNS", runs)
        assert {r.doc_id: bytes(r.rest) for r in repeated_spans.remove_repeats(docs, 100).collect()} == wanted


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, tmp_path):
    folder = str(tmp_path / "tokens")
    shards = token_files.write_tokens(docs, folder, VOCABULARY).orderBy("place").collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    wanted = [tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0] for r in docs.orderBy("doc_id").collect()]
    found = []
    for s in shards:
        shard = token_files.TokenShard(folder, s.shard, s.bytes_per_id)
        found += [shard.tokens(k, k + 1).tolist() for k in range(len(shard))]
    assert found == wanted
    starts = [r.start for r in token_files.read_index(spark, folder).orderBy("doc_id").collect()]
    assert starts == np.cumsum([0, *map(len, wanted)])[:-1].tolist()


def test_edited_counts_equal_a_new_count(spark, docs):
    rng = random.Random(8)
    edits, texts = [], {r.doc_id: r.text or "" for r in docs.collect()}
    wanted, tokenizer = {}, Encoder(VOCABULARY).tokenizer
    for i, t in texts.items():
        places = sorted(rng.sample(range(len(t) + 1), min(len(t), 8) // 2 * 2))
        for a, b in reversed(list(zip(places[::2], places[1::2]))):
            b = min(b, a + rng.choice([0, 1, 30]))
            new = rng.choice(["", " ", "'s", "x", " two words", None])
            edits.append((i, a, b, new))
            t = t[:a] + (new or "") + t[b:]
        wanted[i] = len(tokenizer.encode(t, add_special_tokens=False).ids)
    table = spark.createDataFrame(edits, "doc_id long, start long, stop long, new string")
    assert {r.doc_id: r.n_tokens for r in edited_token_counts(docs, table, VOCABULARY).collect()} == wanted


def test_mix_meets_its_weights_and_keeps_every_document(spark, docs):
    sources = mixing.plan(docs, max_repeats=1.5)
    repeats = [r.repeats for r in sources.collect()]
    assert min(repeats) == pytest.approx(1) and max(repeats) == pytest.approx(1.5, abs=1e-3)
    mixed = mixing.mix(docs, sources).select("doc.doc_id", "epoch").collect()
    assert {r.doc_id for r in mixed if r.epoch == 1} == {r.doc_id for r in docs.collect()}
    with pytest.raises(ValueError):
        mixing.plan(docs)


@pytest.mark.parametrize("large", [10, 30])
def test_largest_source_gives_one_whole_pass(spark, large):
    table = spark.createDataFrame([(i, "word", "large" if i < large else "small") for i in range(large + 3)], "doc_id long, text string, source string")
    mixed = mixing.mix(table, mixing.plan(table, max_repeats=2.0)).where("epoch = 1")
    assert mixed.count() == large + 3


def test_toxicity_is_learned_from_words(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, 40) + (" vile" if i % 4 == 0 else "") + " end", int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame([*rows, (400, None, None)], "doc_id long, text string, toxic int")
    weights = toxicity.train(table, table.where("doc_id < 300").select("doc_id", "toxic"))
    right = [(r.score >= 0.5) == bool(r.doc.toxic) for r in toxicity.score(table, weights).collect() if r.doc.doc_id >= 300]
    assert sum(right) >= 99
    assert toxicity.score(table, toxicity.train(table, table.limit(0))).count() == 401


@pytest.mark.parametrize("labels", [[], [(0, None), (1, None)]])
def test_without_labels_no_document_counts_as_toxic(spark, docs, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == docs.count()


def test_licence_phrases_and_expressions(spark):
    texts = ["Under CC BY, cc-by 4.0. All rights reserved", None, "# SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND BSD-3-Clause\n", "ccby"]
    found = [tuple(r)[1:] for r in licences.find_licences(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)).collect()]
    assert found[0] == (10, 3, 1, 7, "cc-by,reserved", "cc-by,reserved", 1.0)
    assert found[1] == (0, 0, None, None, "", "", 0.0)
    assert found[2][5:] == ("bsd-3-clause,gpl-2.0-only,mit", 0.1) and found[3][5:] == ("", 0.0)
    assert licences.postfix("a or b and c with d") == ["a", "b", "c", "d", "with", "and", "or"]


def test_licence_notices_name_their_licence(spark):
    texts = {
        "License: MIT": "mit", "under the GNU GPL v3": "gpl", "Licensed under the Apache terms": "apache", "we admit licenses": "",
        "/* SPDX-License-Identifier: MIT. And more */": "mit", "é SPDX-License-Identifier: ISC\r\nSPDX-License-Identifier : Zlib OR\n": "isc,zlib",
        "the SPDX-License-Identifier tag": "", "SPDX-License-Identifier:": "",
    }
    found = licences.find_licences(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.doc.text: r.labels for r in found} == texts
    assert licences.find_licences(spark.createDataFrame([], "text string")).count() == 0


def test_licence_phrase_places_match_a_search_word_by_word(spark):
    rng = random.Random(9)
    parts = ["CC", "by", "General", "public", "LICENSE", "all", "rights", "reserved", "é", "spdx-license-identifier: mit"]
    texts = [None, "", *("".join(rng.choice(parts) + rng.choice([" ", "-", ".\n"]) for _ in range(n)) for n in [*range(200), 200_000])]
    wanted = []
    for t in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
        at = [(k, label) for phrase, label in licences.BASE_PHRASES.items() for k in range(len(words)) if words[k : k + phrase.count(" ") + 1] == phrase.split()]
        places = [k for k, _ in at]
        wanted.append((len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in at}))))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert {r.doc.doc_id: tuple(r)[1:6] for r in licences.find_licences(table).collect()} == dict(enumerate(wanted))


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((60, 16))
    rows = np.concatenate([base, base[:20] + 0.12 * rng.standard_normal((20, 16)), 5 * base[:5]])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    odd = [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [None, 1.0]), (104, [1.0, 2.0]), (105, [])]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(rows)), *odd], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(table).collect()}
    assert [found[i].n_links for i in range(len(rows))] == links.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)


def test_equal_vectors_count_each_other_but_are_compared_once(spark):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((4, 8))
    near = base[0] + 0.05 * rng.standard_normal(8)
    rows = [base[0]] * 3000 + [near] * 20 + [base[1]] * 2 + [base[2], 2 * base[3], base[3]]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    expected = [(3019, 0)] * 3020 + [(1, 3020)] * 2 + [(0, 3022), (1, 3023), (1, 3023)]
    found = vector_dedup.near_duplicate_vectors(table.unionAll(table.where("vec_id in (1, 3022)"))).collect()
    assert len(found) == len(rows) + 2
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == dict(enumerate(expected))


def test_vectors_of_many_blocks_and_a_dense_group_find_their_copies(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 16)
    monkeypatch.setattr(vector_dedup, "WINDOW", 4)
    rng = np.random.default_rng(5)
    base = rng.standard_normal((3000, 64))
    base[:1000] += 1.22 * rng.choice([-1, 1], 64)  # a common cosine of about 0.6
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = rng.standard_normal((3000, 64))
    aside -= (aside * base).sum(axis=1, keepdims=True) * base
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    rows = np.concatenate([base, 0.951 * base + np.sqrt(1 - 0.951**2) * aside])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.component_id for r in vector_dedup.near_duplicate_vectors(table).collect()}
    assert sum(found[i] == found[i + 3000] for i in range(3000)) >= 2997


def test_urls_follow_rules_then_templates(spark):
    urls = ["http://A.Example.org/es/1?x", "https://b.org/", "no url", None, "http://c.net/de/5#a", "http://b.org"]
    urls += [f"http://bad.com/de/{k}" for k in range(30)] + ["http://bad.com/xx/7"]
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "com/de/")]
    found = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert (found[0].host, found[0].path, found[0].rule, found[0].verdict) == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[1].rule == "org/" and found[5].rule is None and found[2].host == found[3].path == ""
    assert found[36].verdict == "block" and len(found) == len(urls)  # its host has blocked examples only
