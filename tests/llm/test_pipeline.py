"""The corpus pipeline stage by stage, on made-up documents with odd rows and names that the operators use themselves."""

import random

import pytest

import corpus_pipeline
from seatwise.llm import mixing, token_files, url_filter
from seatwise.llm.jobs import tokenizer_path

EXTRA = ("_place", "_row", "row", "_hash", "_likely", "_bits", "doc", "id", "score", "tokens", "position", "_source", "c1")


def test_all_stages_keep_the_columns_they_are_given(spark, tmp_path):
    rng = random.Random(1)
    texts = [" ".join(f"w{rng.randrange(500)}" for _ in range(60)) for _ in range(12)]
    texts += [texts[0], texts[0] + " more", None, "", texts[1] + " " + texts[2]]
    rows = [(i, t, "ab"[i % 2], *(f"{c}{i}" for c in EXTRA)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'doc_id' else 'string'}" for c in ("doc_id", "text", "source", *EXTRA)))
    spark.createDataFrame([(0, 0), (1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(7, texts[5])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    gone = {"toxicity": set(), "near-duplicates": {12, 13}, "benchmark passages": {5}, "source mix": set()}
    left = {r[0]: r for r in rows}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "source", *EXTRA]
        left = {i: r for i, r in left.items() if i not in gone[name]}
        assert {r.doc_id: tuple(r) for r in docs.collect()} == left, name
    index = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r.doc_id for r in index.collect()} == set(left) and index.count() == docs.count()


def test_token_files_of_a_mix_hold_all_sources_in_every_stretch(spark, tmp_path):
    rows = [(i, f"text {i % 50}", "large") for i in range(2000)] + [(2000 + i, "text", "small") for i in range(1000)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    shards = token_files.write_tokens(docs, str(tmp_path / "t"), tokenizer_path(), shuffled=True).orderBy("place").collect()
    order = [int(i) for s in shards for i in token_files.TokenShard(str(tmp_path / "t"), s.shard, s.bytes_per_id).docs]
    assert sorted(order) == sorted(r[0] for r in rows)
    assert all(150 < sum(i >= 2000 for i in order[k : k + 400]) < 250 for k in range(0, 4000, 400))
    assert sum(a == b for a, b in zip(order, order[1:])) < 5


def test_sources_without_spaces_are_weighed_by_their_tokens(spark):
    # A text in a script without spaces has one word but as many tokens as others.
    docs = spark.createDataFrame([(1, "これは空白のない文章です" * 20, "ja"), (2, "plain words with spaces " * 40, "en"), (3, None, None)], "doc_id long, text string, source string")
    exact = {r.source: r.n_tokens for r in mixing.plan(docs, max_repeats=1.0, tokenizer=tokenizer_path()).collect()}
    about = {r.source: r.n_tokens for r in mixing.plan(docs, max_repeats=1.0).collect()}
    assert exact[""] == about[""] == 1 and exact["ja"] > exact["en"] / 2
    assert all(exact[s] / 4 < about[s] < exact[s] * 4 for s in exact)


@pytest.mark.parametrize("deep", ["", "/a/b/c/d/e"])
def test_bad_templates_are_rejected_on_hosts_without_examples(spark, deep):
    urls = [f"http://h{h}.com/{kind}{deep}/{k}" for h in range(6) for kind in ("spam", "news") for k in range(12)]
    urls += [f"http://new{h}.net/{kind}{deep}/{k}" for h in range(3) for kind in ("spam", "news") for k in range(5)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = url_filter.judge_urls(pages, [("block", "com/spam/"), ("allow", "com/news/")]).collect()
    assert all(r.verdict == ("block" if "/spam/" in urls[r.page_id] else "allow") for r in found) and len(found) == len(urls)
    assert sum(r.rule is None for r in found) == 30
    assert url_filter.judge_urls(pages.limit(0), []).count() == 0
