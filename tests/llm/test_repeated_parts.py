"""Shared conversation prefixes and periodic texts against plain versions. All turns and texts are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from marketlake.llm import periodic_runs, prefix_trie


def plain_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    out = []
    for node, found in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = {n for n in below if len(n) == len(node) + 1}
        leaves = sum(not any(m[: len(n)] == n and m != n for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        parent = min(members[node[:-1]]) if node else None
        ends = ",".join(str(c) for c in sorted(found) if conversations[c] == node)
        out.append((min(found), len(node), parent, len(found), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_prefix_trie(spark, monkeypatch):
    random.seed(3)
    turns = [("user", "one two"), ("user", ""), ("", "user"), ("bot", "a b c"), ("bot", "é\nx")]
    conversations = {i * 7 - 300: tuple(random.choices(turns, weights=[9, 1, 1, 3, 1], k=random.randint(0, 6))) for i in range(250)}
    # A third of all conversations are alike.
    conversations |= {i: conversations[-300 + 7] for i in range(10_000, 10_100)}
    monkeypatch.setattr(prefix_trie, "ID_RANGE", 16)
    rows = [(c, [{"role": r or None, "text": t or None} for r, t in found], "x") for c, found in conversations.items()]
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role: string, text: string>>, node string")
    trie = prefix_trie.prefix_trie(table.repartition(5))
    digests = {r["node"]: r["ends_sha256"] for r in prefix_trie.end_digests(trie.ends).collect()}
    none = hashlib.sha256().hexdigest()
    found = [(*r[1:], digests.get(r["node"], none)) for r in trie.nodes.collect()]
    assert sorted(found, key=str) == plain_trie(conversations)


def test_shards_bound_turns():
    import pyarrow as pa

    batch = pa.record_batch([pa.array(range(9)), pa.array([[b"t"] * 2**15] * 9), pa.array([[1]] * 9)], ["conv_id", "turns", "words"])
    assert [len(s) for s in prefix_trie._shards(iter([batch, batch]))] == [2] * 9


def test_trie_of_odd_tables(spark):
    rows = [(1, None, None, "late"), (1, 2, "user", "x"), (1, 2, "user", "x"), (1, 1, "b", None), (None, 0, "user", "lost"), (2, None, None, "late")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    grouped = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in prefix_trie.group_turns(table).collect()}
    assert grouped == {1: [("", "late"), ("b", ""), ("user", "x"), ("user", "x")], 2: [("", "late")]}
    only_root = spark.createDataFrame([(5, []), (4, None)], "conv_id long, turns array<struct<role: string, text: string>>")
    trie = prefix_trie.prefix_trie(only_root)
    assert [tuple(r)[1:] for r in trie.nodes.collect()] == [(4, 0, None, 2, 0, 1, 0)]
    assert sorted(r["conv_id"] for r in trie.ends.collect()) == [4, 5]
    assert prefix_trie.prefix_trie(only_root.limit(0)).nodes.collect() == []


def plain_runs(words, least_words, least_repeats):
    found = {}
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(least_words, least_repeats * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs():
    random.seed(5)
    for _ in range(1500):
        words = [b"%d" % random.randrange(random.choice([1, 2, 4])) for _ in range(random.randint(0, 60))]
        if words and random.random() < 0.6:
            start = random.randrange(len(words))
            period = 1 + (len(words) - start) // random.randint(2, 6)
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        for limits in ((24, 3), (5, 3), (4, 2)):
            # Texts worked on together must not disturb each other.
            texts = [words, words[::-1], words]
            assert periodic_runs.text_runs(texts, *limits) == [plain_runs(t, *limits) for t in texts]


def test_find_runs(spark):
    line = "please accept our terms before reading on "
    texts = [None, "", " \n", "one two", line * 5, "start " + line * 4 + "é  end", "no " * 30_000, line * 3 + "x " + "y " * 24, line * 2]
    rows = [(i if i else None, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[4]], "doc_id long, text string").selectExpr("*", "1 as runs", "2 as n_words", "3 as best")
    found = sorted(periodic_runs.find_runs(docs).collect(), key=lambda r: r["doc_id"] or 0)
    words = line.strip()
    assert [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found] == [
        (None, [], ""),
        (1, [], ""),
        (2, [], ""),
        (3, [], "one two"),
        (4, [(0, 35, 7)], words),
        (4, [(0, 35, 7)], words),
        (5, [(1, 28, 7)], f"start {words} é end"),
        (6, [(0, 30_000, 1)], "no"),
        (7, [(22, 24, 1)], f"{line * 3}x y"),
        (8, [], f"{line}{words}"),
    ]
    columns = {r["doc_id"]: r for r in periodic_runs.run_columns(periodic_runs.find_runs(docs)).collect()}
    assert tuple(columns[5])[1:6] == (1, 1, 28, 7, 4000)
    assert columns[5]["runs_sha256"] == hashlib.sha256(b"1,28,7\n").hexdigest()
    assert tuple(columns[3])[1:6] == (0, None, None, None, None)
    assert periodic_runs.find_runs(docs.limit(0)).collect() == []
