"""Hard negatives, copied passages and shared conversation beginnings on small made-up rows, against brute-force answers."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seatwise.llm import copied_passages, hard_negatives, prefix_trie


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((4, 16))
    rows = [(i, (centres[i % 4] / 4 + rng.standard_normal(16) / 8).tolist(), i % 3, "x") for i in range(300)]
    rows += [(300 + i, rows[7][1], i % 2, None) for i in range(40)]  # ties
    odd = [(400, None, 1, "x"), (401, [float("nan")] * 16, 1, "x"), (402, [None] * 16, 1, "x"), (403, rows[0][1], None, "x"), (404, [0.0] * 16, 1, "x"), (405, [1.0, 2.0], 1, "x"), (406, [], 1, "x"), (None, rows[0][1], 1, "x")]
    df = spark.createDataFrame(rows + odd + rows[:5], "vec_id long, embedding array<double>, label int, score string").repartition(3)
    whole = [(i, np.floor(256 * np.array(v)), label) for i, v, label, _ in rows + odd[4:5]]
    values = np.array([v for _, v, _ in whole]).astype(int)
    want = set()
    for k, (i, v, label) in enumerate(whole):
        if i % 10:
            continue
        scores = values @ values[k]
        order = sorted((j for j in range(len(whole)) if j != k), key=lambda j: (-scores[j], whole[j][0]))
        for p in [j for j in order if whole[j][2] == label][:5]:
            near = [j for j in order if whole[j][2] != label and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]][:5]
            want |= {(i, whole[p][0], r, whole[j][0], scores[p], scores[j]) for r, j in enumerate(near, 1)}
    monkeypatch.setattr(hard_negatives, "ANCHOR_BYTES", 2000)  # several blocks of anchors
    found = hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want
    assert hard_negatives.hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_buckets_leave_out_no_vector_that_reaches_the_score():
    values = np.random.default_rng(1).integers(-50, 50, (500, 8)).astype(float)
    rows = {"id": range(500), "label": [0] * 500, "length": np.sqrt((values**2).sum(1)), "vector": [v.tobytes() for v in values]}
    bucket = hard_negatives.Bucket(pa.RecordBatch.from_pydict({k: list(v) for k, v in rows.items()}))
    for anchor in values[:50]:
        scores = values @ anchor
        for least in np.quantile(scores, (0.3, 0.9, 0.99, 1)):
            found = bucket.candidates(anchor, float(np.sqrt(anchor @ anchor)), float(least))
            assert set(np.flatnonzero(scores >= least)) <= set(found)
        assert len(found) < 300  # those that may reach the best score of all


def copied_words(docs, size):
    """Removed word places by comparing every window with those of smaller ids."""
    first = {}
    for i, text in docs:
        words = (text or "").split()
        for a in range(len(words) - size + 1):
            window = tuple(words[a : a + size])
            first[window] = min(i, first.get(window, i))
    out = []
    for i, text in docs:
        words = (text or "").split()
        gone = {a + k for a in range(len(words) - size + 1) if first[tuple(words[a : a + size])] < i for k in range(size)}
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out)


@pytest.mark.parametrize("size", [2, 10, 50])
def test_copied_passages_match_a_comparison_of_all_windows(spark, monkeypatch, size):
    rng = random.Random(size)
    passages = [" ".join(f"w{rng.randrange(30)}é" for _ in range(n)) for n in (60, 90, 200)]
    texts = [" ".join((rng.choice(passages), f"{k} W{k}", rng.choice(passages)[rng.randrange(100) :], f"x{k}")) for k in range(60)]
    texts += [passages[2]] * 5 + [passages[2].upper(), None, "", " \n\t ", "one", "tick " * 300, "tick " * 130, " ".join(str(rng.randrange(9999)) for _ in range(30_000))]
    docs = [(k * 7 % 101, t) for k, t in enumerate(texts)]
    monkeypatch.setattr(copied_passages, "SHARD_WORDS", 150)
    monkeypatch.setattr(copied_passages, "TASK_WORDS", 400)
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, start string").repartition(3)
    found = copied_passages.remove_copies(df, size).collect()
    assert sorted((r.doc_id, r.n_words, sum(s.stop - s.start for s in r.spans), r.rest) for r in found) == copied_words(docs, size)
    assert copied_passages.remove_copies(df.limit(0), size).count() == 0


def test_rows_that_repeat_an_id_take_nothing_from_each_other(spark):
    text = " ".join(map(str, range(80)))
    found = copied_passages.remove_copies(spark.createDataFrame([(1, text), (1, text), (2, text), (2, text)], "doc_id long, text string"))
    assert sorted((r.doc_id, r.rest == text, r.rest == "") for r in found.collect()) == [(1, True, False)] * 2 + [(2, False, True)] * 2


def nodes_by_hand(conversations):
    """All beginnings of the conversations, each with its members."""
    members, below = defaultdict(list), defaultdict(list)
    for i, turns in conversations.items():
        for k in range(len(turns) + 1):
            members[tuple(turns[:k])].append(i)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in below[node]) or 1
        saved[node] = sum(saved[c] for c in below[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(map(str, sorted(i for i in members[node] if len(conversations[i]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(members[node]), len(node), parent, len(members[node]), len(below[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard", [2, 25, 10**6])
def test_prefix_nodes_match_a_count_of_all_beginnings(spark, monkeypatch, shard):
    rng = random.Random(5)
    conversations = {i: [(rng.choice(("user", "system")), rng.choice(("", "hé", "x" * 50, "a\tb"))) for _ in range(rng.randrange(6))] for i in range(-3, 120)}
    conversations |= {200 + i: [("user", "same"), ("user", "same")] for i in range(60)} | {300: [("user", "same")] * 500}
    turns = [(i, k, role or None, text or None, "x") for i, t in conversations.items() for k, (role, text) in enumerate(t)]
    turns += [(None, 1, "user", "nobody's", "x")]
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard)
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, place string").repartition(3)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = prefix_trie.prefix_nodes(df, ids).collect()
    want = nodes_by_hand(conversations)
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_prefix_nodes_without_turns_or_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_nodes(none).count() == 0
    (root,) = prefix_trie.prefix_nodes(none, spark.createDataFrame([(4,), (4,), (12,)], "conv_id long")).collect()
    assert tuple(root)[:7] == (4, 0, None, 2, 0, 1, 0) and root.ends_sha256 == hashlib.sha256(b"4,12").hexdigest()


def test_turns_without_number_come_first_and_repeated_turns_count(spark):
    rows = [(1, 2, "user", "b"), (1, None, "user", "a"), (1, 2, "user", "b"), (2, 0, "user", "a"), (2, 1, "user", "b")]
    found = prefix_trie.prefix_nodes(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert sorted((r.depth, r.n_convs) for r in found.collect()) == [(0, 2), (1, 2), (2, 2), (3, 1)]
