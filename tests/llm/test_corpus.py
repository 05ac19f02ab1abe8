"""Corpus operators against brute force, round trips and held-out accuracy. All texts and pages are made up for the tests."""

import base64
import hashlib
import itertools
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marketlake.llm import (
    exact_dedup,
    language_id,
    pieces,
    queries,
    shards,
    simhash,
    source_mix,
    token_files,
    url_filter,
    vector_search,
    warc,
)
from marketlake.llm.components import connected_components
from marketlake.session import fresh_folder

WORDS = "river stone light paper under seven green house count maple north quiet".split()
#: A null, an empty and a blank text, non-ASCII letters, a literal space sign, repeats and a long text.
TEXTS = [
    None,
    "",
    " \t\n",
    "Same Text Here",
    "same text here",
    "SAME TEXT HERE",
    "É stays É",
    "é stays é",
    "▁ sign  two  spaces\nand\ttab",
    "x",
    "日本語テキスト 🙂",
    " ".join(WORDS * 40),
    " ".join([*WORDS * 40, "end"]),
    " ".join(reversed(WORDS * 30)),
    "river " * 3000,
]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def documents(spark, texts=TEXTS, columns=""):
    rows = [(i, t, "ab"[i % 2] if i % 5 else None) for i, t in enumerate(texts)]
    # Extra columns whose names the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr(
        "*", "1 as size", "'k' as kept", "2 as fingerprint", "'l' as lang", "3 as shard", "4 as node"
    )


def empty(spark):
    return documents(spark).where("doc_id < 0")


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_groups(spark):
    found = {r["doc_id"]: r for r in exact_dedup.exact_groups(documents(spark)).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        same = [j for j, other in enumerate(TEXTS) if folded(other) == folded(text)]
        digest = hashlib.sha256(folded(text).encode()).hexdigest()
        assert tuple(found[i]) == (i, max(same), len(same), i == max(same), digest)
    assert exact_dedup.exact_groups(empty(spark)).count() == 0


def test_exact_groups_with_one_dominant_text(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "if(id % 3 = 0, 'Hot', concat('t', id div 2)) as text")
    found = exact_dedup.exact_groups(docs)
    assert found.where("text_sha256 = sha2('hot', 256)").agg(F.min("group_size"), F.max("keep_id")).first()[:] == (2000, 5997)
    assert found.where("kept").count() == docs.select(F.lower("text")).distinct().count()
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == found.where("kept").count()


def brute_fingerprint(text, size=4):
    words = re.findall("[^\x20\x09-\x0d]+", folded(text))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_duplicates(spark):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark)).collect()}
    prints = [brute_fingerprint(t) for t in TEXTS]
    links = [(i, j) for i, j in itertools.combinations(range(len(TEXTS)), 2) if (prints[i] ^ prints[j]).bit_count() <= 4]
    groups = smallest_reachable(range(len(TEXTS)), links)
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in found.items()} == {
        i: (f"{p:016x}", groups[i]) for i, p in enumerate(prints)
    }
    assert simhash.near_duplicates(empty(spark)).count() == 0


def test_dropping_copies_spares_other_texts_with_the_same_doc_id(spark):
    long, near = " ".join(WORDS * 40), " ".join([*WORDS * 40, "end"])
    rows = [(1, long), (5, near), (5, "other words here"), (None, long), (7, "THE words"), (9, "the words"), (7, "12 34"), (None, "5")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit("l"))

    def kept(found):
        return sorted((tuple(r)[:2] for r in found.collect()), key=str)

    assert kept(exact_dedup.drop_exact_copies(docs)) == sorted((r for r in rows if r not in [(None, long), (7, "THE words")]), key=str)
    assert kept(simhash.drop_near_copies(docs)) == sorted((r for r in rows if r not in [(None, long), (5, near), (9, "the words")]), key=str)
    assert kept(language_id.drop_unidentified(docs)) == sorted(rows[:6], key=str)


@pytest.mark.parametrize(
    ("drop", "copied", "other"),
    [
        (exact_dedup.drop_exact_copies, "page 76213", "page 224883"),
        (simhash.drop_near_copies, "page 54078", "page 251448"),
    ],
)
def test_texts_with_equal_short_hashes_are_told_apart(spark, drop, copied, other):
    # The 32-bit hashes of both texts, or of their digests, are equal.
    docs = spark.createDataFrame([(1, copied), (None, copied), (None, other)], "doc_id long, text string")
    assert sorted((tuple(r) for r in drop(docs).collect()), key=str) == [(1, copied), (None, other)]


def test_tiles_find_every_close_pair():
    random = np.random.default_rng(5)
    centres = random.integers(0, 2**63, 300, dtype=np.uint64)
    flips = np.uint64(1) << random.integers(0, 64, (5, 900), dtype=np.uint64)
    prints = np.unique(np.concatenate([centres, np.repeat(centres, 3) ^ np.bitwise_xor.reduce(flips, axis=0)]))
    left, right = prints[::2], prints[1::2]
    ordered = np.concatenate([left, right])
    root = simhash.linked(left, right, 5)
    close = np.argwhere(np.bitwise_count(left[:, None] ^ right) <= 5)
    assert len(close) and all(root[a] == root[len(left) + b] for a, b in close)
    links = [(a, len(left) + b) for a, b in close.tolist()]
    apart = smallest_reachable(range(len(ordered)), links)
    assert len(set(root.tolist())) == len(set(apart.values()))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(7, 7), (260, 261)]
    found = {r[0]: r[1] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 260)} | {261: 260}


def plain_code_length(texts, text):
    """Bits by counting byte after byte: the longest known context, else an escape to the next shorter one."""
    start = b"\n" * 3
    sample = start + start.join(texts)
    counts = defaultdict(Counter)
    for i in range(len(sample)):
        for order in range(4):
            if i >= order:
                counts[sample[i - order : i]][sample[i]] += 1

    @cache
    def chance(context, byte):
        seen = counts[context]
        total = sum(seen.values())
        if context and total < 4:
            return chance(context[1:], byte)
        left = set(range(256)) - set(seen)
        if byte in seen:
            return seen[byte] / (total + (len(seen) if left else 0))
        below = {b: chance(context[1:], b) if context else 1 / 256 for b in left}
        return len(seen) / (total + len(seen)) * below[byte] / sum(below.values())

    coded = start + text
    return -sum(math.log2(chance(coded[i - 3 : i], coded[i])) for i in range(3, len(coded)))


def test_code_lengths_equal_those_of_a_plain_count():
    texts = [b"abab abba " * 3, b"bab a"]
    tree = language_id.fit(texts)
    width = np.append(256 - (tree.symbol > 0).sum(), np.ones(tree.cost.shape[1] - 1))
    assert np.allclose((np.exp2(-tree.cost.astype(float)) * width).sum(axis=1), 1, atol=1e-4)
    for text in (b"abba ab", b"bbbb", b"ab xyz ab", b""):
        assert math.isclose(language_id.code_length(tree, text), plain_code_length(texts, text), rel_tol=1e-5)


def test_every_labelled_language_is_learned(spark, monkeypatch):
    """250 made-up languages with three letters each, one of them with a single text far longer than a piece."""
    letters = [chr(0x4E00 + i) for i in range(750)]

    def words(language, seed, count):
        own = letters[3 * language : 3 * language + 3]
        return " ".join("".join(own[(seed * 7 + i * i + k) % 3] for k in range(4)) for i in range(count))

    rows = [(i, words(i % 250, i, 30), f"l{i % 250:03}") for i in range(250, 1750)]
    rows = [r for r in rows if r[2] != "l007"] + [(0, words(7, 1, 20_000), "l007"), (7, words(7, 2, 9), None), (8, words(8, 2, 9), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    monkeypatch.setattr(language_id, "MOST_PIECES", 1000)
    sample = language_id.sample_pieces(docs).groupBy("lang").agg(F.count("*").alias("n"), F.max(F.char_length("piece")).alias("longest")).collect()
    assert len(sample) == 250 and max(r["n"] for r in sample) == 4 and max(r["longest"] for r in sample) == language_id.PIECE
    model = language_id.fit_languages(docs)
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(docs, model).collect()}
    assert found[0] == found[7] == "l007" and found[8] == "l008"
    assert sum(a.nbytes for tree in model.values() for a in tree) < 10e6


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    found = language_id.identify(docs, language_id.fit_languages(docs))
    right = found.where(language_id.held_out(F.col("doc_id"))).join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.95


def test_texts_without_letters_have_no_language(spark):
    docs = documents(spark, [None, "", "123 !?", "plain words", "more plain words"])
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(docs, language_id.fit_languages(docs)).collect()}
    assert [found[i] for i in range(5)] == ["und", "und", "und", "l", "l"]
    assert language_id.identify(docs, language_id.fit_languages(empty(spark))).where("lang_pred <> 'und'").count() == 0


@pytest.mark.parametrize(
    ("url", "expected"),
    [
        (None, ("", "", None)),
        ("no scheme.com/", ("", "", None)),
        ("https://WWW.Example.com/en/a?b://c", ("www.example.com", "/en/a", "www.example.com/en/")),
        ("http://blog.example.com/en/", ("blog.example.com", "/en/", "example.com/en/")),
        ("http://notexample.com/en/", ("notexample.com", "/en/", "com/")),
        ("http://a.com", ("a.com", "", None)),
        ("http://a.net/es/x#y", ("a.net", "/es/x", "net/es/")),
        ("x\n://b.net?/fr/", ("b.net", "", None)),
    ],
)
def test_url_rules(spark, url, expected):
    host, path = url_filter.url_parts(F.col("url"))
    row = spark.createDataFrame([(url,)], "url string").select(
        host, path, url_filter.matching_rule(host, path, url_filter.PRODUCTION_RULES)
    )
    assert tuple(row.first()) == expected


def test_host_reputation_shrinks_and_blocks(spark):
    outcomes = [(f"http://bad.x.org/{i}", True) for i in range(200)] + [("http://new.x.org/", True)]
    outcomes += [(f"http://h{i % 40}.y.org/", False) for i in range(800)] + [("http://none.y.org/", None), (None, None)]
    rows = [(i, url, bad) for i, (url, bad) in enumerate(outcomes)]
    found = {r["host"]: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, bad boolean")).collect()}
    assert found["bad.x.org"]["verdict"] == "block" and found["h1.y.org"]["verdict"] == "allow"
    assert found["none.y.org"]["verdict"] == "allow" and found["none.y.org"]["bad_share"] < 0.2 < found["new.x.org"]["bad_share"]


def plain_reputation(outcomes):
    """Posterior mean and lower bound of the bad share of every host, level by level. All suffixes have one label."""
    pages, bad = Counter(h for h, b in outcomes if b is not None), Counter(h for h, b in outcomes if b)
    hosts = {h for h, _ in outcomes}
    means = dict.fromkeys(hosts, (sum(bad.values()) + 1) / (sum(pages.values()) + 2))
    for labels in (1, 2, 9):
        units = defaultdict(list)
        for host in hosts:
            units[".".join(host.split(".")[-labels:])].append(host)
        counted = [(means[own[0]], sum(pages[h] for h in own), sum(bad[h] for h in own), own) for own in units.values()]
        excess = sum((b - n * m) ** 2 - n * m * (1 - m) for m, n, b, _ in counted)
        scale = sum(n * (n - 1) * m * (1 - m) for m, n, _, _ in counted)
        strength = min(max(scale / excess - 1, 1), 10_000) if excess > 0 else 10_000
        means = {h: (m * strength + b) / (strength + n) for m, n, b, own in counted for h in own}
    deviation = {h: math.sqrt(m * (1 - m) / (strength + pages[h] + 1)) for h, m in means.items()}
    return {h: (m, max(0, m - 1.645 * deviation[h])) for h, m in means.items()}


def test_host_reputation_equals_a_plain_calculation(spark):
    random = np.random.default_rng(5)
    outcomes = [("unseen.a.net", None), ("", True), ("", None)]
    for host, share in itertools.product(["x.a.net", "y.a.net", "b.net", "x.c.org", "y.c.org", "d.org"], (0.1, 0.7)):
        host = f"h{share}".replace(".", "") + "." + host
        outcomes += [(host, bool(b)) for b in random.random(random.integers(1, 60)) < share]
    found = url_filter.host_reputation(spark.createDataFrame(outcomes, "host string, bad boolean")).collect()
    expected = plain_reputation(outcomes)
    assert len(found) == len(expected)
    for r in found:
        assert (r["bad_share"], r["bad_share_low"]) == pytest.approx(expected[r["host"]])


def test_url_verdicts_of_no_pages(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string, bad boolean")).count() == 0


def test_domains_under_a_suffix_of_two_labels(spark):
    rows = [(f"h{i % 20}.bad.co.uk", True) for i in range(400)] + [(f"h{i % 20}.good.co.uk", False) for i in range(400)]
    rows += [("new.bad.co.uk", None), ("new.good.co.uk", None), ("a.b.city.test", None)]
    outcomes = spark.createDataFrame(rows, "host string, bad boolean")
    found = {r["host"]: r["bad_share"] for r in url_filter.host_reputation(outcomes).collect()}
    assert found["new.bad.co.uk"] > 0.8 and found["new.good.co.uk"] < 0.2
    labels = url_filter.suffix_labels(F.col("host"), ["co.uk", "b.city.test", "city.test"])
    counted = {r[0]: r[1] for r in outcomes.select("host", labels).distinct().collect()}
    assert (counted["new.bad.co.uk"], counted["a.b.city.test"]) == (2, 3)


def test_token_files(spark, tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/word_bpe_49k.json"
    whole = Tokenizer.from_file(path)
    ids = [np.array([*whole.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for t in TEXTS]
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    listed = token_files.write_token_files(documents(spark).repartition(3), fresh_folder(spark, "tokens"), path)
    found = {r["doc_id"]: r for r in token_files.read_token_files(listed).collect()}
    assert {i: (r["start"], bytes(r["ids"])) for i, r in found.items()} == {
        i: (starts[i], x.tobytes()) for i, x in enumerate(ids)
    }
    asked = {}
    for file in listed.collect():
        asked |= token_files.TokenFile(file["path"]).find([3, 11, 99])
    assert sorted(asked) == [3, 11] and (asked[11] == ids[11]).all()


def test_whole_token_files_are_read_in_large_pieces(tmp_path, monkeypatch):
    random = np.random.default_rng(2)
    ids = [random.integers(0, 50_000, 40_000 if i == 77 else i % 50).astype("<u4").tobytes() for i in range(2000)]
    with open(tmp_path / "ids", "wb") as file:
        token_files.write_frames(file, enumerate(ids))
    monkeypatch.setattr(token_files, "READ_BYTES", 2**15)
    opened = token_files.TokenFile(f"file://{tmp_path}/ids")
    reads = []

    class Counted:
        def read_at(self, size, start, file=opened.file):
            reads.append(size)
            return file.read_at(size, start)

    opened.file = Counted()
    assert list(opened.all_ids()) == ids
    assert len(reads) < 20 and sorted(reads)[-2] <= 2**15 < max(reads)


def test_token_files_of_no_documents(spark, tokenizers):
    listed = token_files.write_token_files(empty(spark), fresh_folder(spark, "tokens"), f"{tokenizers}/word_bpe_49k.json")
    assert token_files.read_token_files(listed).count() == 0


def test_short_way_of_words(tokenizers):
    words = token_files.WordTokenizer(f"{tokenizers}/word_bpe_49k.json")
    assert words.short_way
    for text in ["Don't STOP'LL", "Ünïcode Straße's", "a1b22.c,;", "µª²", "<|endoftext|>x", "'S 'tis o'clock"]:
        assert words.encode(text.encode()) == np.array(words.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_pieces_are_lossless_and_repeatable(spark, tokenizers):
    path = f"{tokenizers}/piece_bpe_32k.model"
    first = pieces.encode_texts(documents(spark), path).collect()
    again = pieces.encode_texts(documents(spark).repartition(5), path).collect()
    assert all(r["lossless"] for r in first) and sorted(first) == sorted(again)
    assert pieces.encode_texts(empty(spark), path).count() == 0


def test_pieces_follow_their_exact_distribution(tokenizers):
    vocabulary = pieces.load_vocabulary(f"{tokenizers}/piece_bpe_32k.model")
    weight = {vocabulary.content[i]: w for _, ids, logs in vocabulary.by_length for i, w in zip(ids.tolist(), logs.tolist(), strict=True)}

    def ways(text):
        if not text:
            yield (), 0.0
        for end in range(1, len(text) + 1):
            if text[:end] in weight:
                for rest, log in ways(text[end:]):
                    yield (text[:end], *rest), log + weight[text[:end]]

    chances = {way: math.exp(log) for way, log in ways(b" hest")}
    draws = 40_000
    sampled = Counter(
        tuple(vocabulary.content[i] for i in found.tolist())
        for found in pieces.encode(["hest"] * draws, np.arange(draws, dtype=np.uint64), vocabulary)
    )
    assert max(abs(sampled[way] / draws - c / sum(chances.values())) for way, c in chances.items()) < 0.01


def test_long_words_fall_apart_where_no_piece_crosses(tokenizers):
    vocabulary = pieces.load_vocabulary(f"{tokenizers}/piece_bpe_32k.model")
    known = set(vocabulary.content)
    # Made up of all signs that the pieces have, so that some neighbours do and others don't share a piece.
    signs = sorted({c for piece in known if len(piece) > 2 for c in piece.decode(errors="ignore")} - {" "})
    random = np.random.default_rng(2)
    word = " " + "".join(signs[i] for i in random.integers(0, len(signs), 3000)) + "international" * 20
    parts = pieces._parts(word, vocabulary)
    assert "".join(parts) == word and len(parts) > 100
    seam = 0
    for part in parts[:-1]:
        seam += len(part)
        around = [(i, j) for i in range(max(0, seam - 12), seam) for j in range(seam + 1, seam + 13)]
        assert not any(word[i:j].encode() in known for i, j in around)
    # A text without spaces takes about as long as one with them.
    text = "".join(chr(0x3041 + i) for i in random.integers(0, 80, 1_000_000))
    (found,) = pieces.encode([text], np.ones(1, np.uint64), vocabulary)
    assert pieces.decode(found, vocabulary) == text


def test_source_mix(spark):
    docs = documents(spark, [" ".join(WORDS[: 1 + i % 12]) for i in range(900)] + [None, ""])
    rows = source_mix.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == 902 and all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    total = sum(r["size"] for r in rows)
    assert math.isclose(sum({r["source"]: r["target"] for r in rows}.values()), total)
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) < 0.01 * own[0]["target"]
    again = source_mix.mix_sources(docs.repartition(7)).collect()
    assert {r["doc_id"]: r["taken"] for r in again} == {r["doc_id"]: r["taken"] for r in rows}
    assert source_mix.mix_sources(empty(spark)).count() == 0


@pytest.mark.parametrize("seats", [1, 7, 100, 5000])
def test_blocks_equal_a_seat_by_seat_award(spark, seats):
    random = np.random.default_rng(seats)
    claims = {
        "even": [10.0] * 9,
        "skewed": [0.0, 1.0, 1.0, 3.0, 1e6],
        "mixed": (random.pareto(1, 60) + 0.01).round(2).tolist(),
        "alone": [5.0],
    }
    rows = [(group, party, votes) for group, all_votes in claims.items() for party, votes in enumerate(all_votes)]
    df = spark.createDataFrame(rows, "own string, party int, votes double")
    found = {(r["own"], r["party"]): r["won"] for r in source_mix.highest_quotients(df, "party", "votes", F.lit(seats), ["own"]).collect()}
    expected = Counter()
    for group, votes in claims.items():
        for _ in range(seats):
            expected[group, max(range(len(votes)), key=lambda i: (votes[i] / (2 * expected[group, i] + 1), -i))] += 1
    assert found == {key: won for key, won in expected.items() if won}


def test_small_sources_and_shards_reach_their_targets(spark):
    # One long document outweighs its source's other shards, and the source outweighs the other two.
    sizes = [("huge", 3_000_000)] + [("huge", 2)] * 3000 + [("small", 1)] * 9 + [("tiny", 3)]
    rows = [(i, source, size) for i, (source, size) in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n int").selectExpr("doc_id", "source", "repeat('w ', n) as text")
    found = source_mix.mix_sources(docs, weights=(1,)).join(docs.select("doc_id", "source"), "doc_id").collect()
    for source in ("huge", "small", "tiny"):
        own = [r for r in found if r["source"] == source]
        assert own[0]["target"] > 0 and abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 0.001 * own[0]["target"]
    short = [r for r in found if r["source"] == "huge" and r["size"] == 2]
    assert sum(r["taken"] for r in short) > 0.9 * sum(r["size"] for r in short)


def test_rows_that_share_a_doc_id_are_mixed_alike(spark):
    rows = [(1, "one two", "a"), (1, "one two", "a"), (None, "three", "a"), (None, "four five", "a"), (2, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = [tuple(r) for r in source_mix.mixed_documents(docs).collect()]
    assert sorted(mixed, key=str) == sorted(rows[:4], key=str)


def test_documents_without_doc_id_are_mixed_one_by_one(spark):
    rows = [(None, f"text {i}", source) for source in "ab" for i in range(300)] + [(None, "same text", "a")] * 300
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    targets = {r["source"]: r["target"] for r in source_mix.source_targets(
        spark.createDataFrame([("a", 1200), ("b", 600)], "source string, source_size long"), (1, 2), 3
    ).collect()}
    mixed = Counter(tuple(r) for r in source_mix.mixed_documents(docs, weights=(1, 2)).collect())
    for source, target in targets.items():
        assert abs(2 * sum(n for r, n in mixed.items() if r[2] == source) - target) <= 0.01 * target
    assert set(mixed) <= set(rows) and sum(source_mix.mix_sources(docs, (1, 2)).toPandas()["taken"]) == pytest.approx(1800, rel=0.01)


def test_targets_stop_at_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), (None, 490), ("c", 0)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in source_mix.source_targets(sizes, (5, 2, 1), 3).collect()}
    # Weights a 5, b 2, c 1, null 5: a stops at 30 and c at 0, the rest is shared 2 to 5.
    assert found == pytest.approx({"a": 30, "b": 970 * 2 / 7, "c": 0, None: 970 * 5 / 7})


def smallest_largest(sizes, shards_left):
    """Brute force over all ways to cut."""
    if shards_left == 1 or len(sizes) <= 1:
        return sum(sizes)
    return min(max(sum(sizes[:i]), smallest_largest(sizes[i:], shards_left - 1)) for i in range(1, len(sizes)))


def test_shard_borders_are_the_best(spark):
    random = np.random.default_rng(3)
    for count in (1, 4, 9):
        sizes = random.integers(5, 12, count).tolist()
        groups = spark.createDataFrame([(i * 3, s) for i, s in enumerate(sizes)], "text_group int, bytes long")
        borders = shards.shard_borders(groups, 3)
        loads = Counter()
        for r in groups.withColumn("shard", borders.shard_of(F.col("text_group"))).collect():
            loads[r["shard"]] += r["bytes"]
        assert max(loads.values()) == smallest_largest(sizes, 3) and max(loads) < 3


def test_shards(spark):
    docs = documents(spark, TEXTS * 3 + ["hot"] * 300)
    rows = shards.assign_shards(docs, 4).collect()
    texts = TEXTS * 3 + ["hot"] * 300
    by_shard, by_text = {}, {}
    for r in rows:
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 8, zlib.crc32(text))
        by_shard.setdefault(r["shard"], []).append(r["slot"])
        by_text.setdefault(text, set()).add(r["shard"])
    assert len(rows) == len(texts) and all(len(s) == 1 for s in by_text.values())
    assert set(by_shard) <= set(range(4)) and all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert shards.assign_shards(empty(spark)).count() == 0


def test_vector_search(spark):
    random = np.random.default_rng(1)
    vectors = random.integers(-120, 120, (400, 12)) * random.integers(0, 2, (400, 12))
    vectors[50:60] = vectors[0]
    rows = [(i, [x / 256 for x in v]) for i, v in enumerate(vectors.tolist())]
    rows += [(900, None), (901, [0.1, None]), (902, [float("nan")] * 12), (903, [float("inf")] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select(
        "vec_id", vector_search.quantised(F.col("embedding")).alias("vector")
    )
    found = sorted(tuple(r) for r in vector_search.search(table.where("vec_id % 7 = 0"), table, 5).collect())
    expected = []
    for i in range(0, 400, 7):
        scores = vectors @ vectors[i]
        best = [j for j in np.lexsort((np.arange(400), -scores)).tolist() if j != i][:5]
        expected += [(i, n, j, int(scores[j])) for n, j in enumerate(best, 1)]
    assert found == expected
    assert vector_search.search(table.where("vec_id = 7"), table.where("vec_id < 3"), 5).count() == 3
    repeated = table.where("vec_id = 7").unionByName(table.where("vec_id = 7"))
    assert sorted(tuple(r) for r in vector_search.search(repeated, table, 5).collect()) == expected[5:10]
    assert vector_search.search(table, table.where("vec_id < 0"), 5).count() == 0


def test_warc_round_trip(spark):
    html = [None, "", "<p>é</p>", "<p>é</p>", "long " * 9000, "long " * 9000, "x" * 70_000]
    pages = [(i, None if i == 1 else f"http://a.org/ü {i}\r\nX: y", h) for i, h in enumerate(html)]
    listed = warc.write_archives(
        spark.createDataFrame(pages, "page_id long, url string, html string"), fresh_folder(spark, "warc"), segment_bytes=10_000
    )
    found = {r["page_id"]: r for r in warc.read_archives(listed).collect()}
    assert len(found) == len(html)
    for i, text in enumerate(html):
        payload = (text or "").encode()
        first = next(j for j, other in enumerate(html) if (other or "") == (text or ""))
        assert found[i]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert found[i]["refers_to"] == (None if first == i else first)
        assert found[i]["payload"] == (payload if first == i else None)


def test_archives_of_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, f"file://{tmp_path}/none")).count() == 0


def test_warc_pages_without_or_with_repeated_page_id(spark, tmp_path):
    long = "y" * 70_000
    pages = [(None, long), (None, "a"), (None, "a"), (5, long + "z"), (5, long + "z"), (5, "b"), (7, long + "z"), (None, "b")]
    table = spark.createDataFrame([(i, "http://a.org/", h) for i, h in pages], "page_id long, url string, html string")
    table.write.parquet(f"{tmp_path}/pages.parquet")
    found = queries.warc_round_trip(spark, str(tmp_path)).select("page_id", "payload_bytes", "record_type", "refers_to").collect()
    refers_to = [None] * 6 + [5, 5]
    expected = [(i, len(h), "revisit" if r else "response", r) for (i, h), r in zip(pages, refers_to, strict=True)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_damaged_framing_is_an_error():
    body = warc.chunked(b"abc" * 5000)
    assert warc.unchunked(body) == b"abc" * 5000
    with pytest.raises(ValueError):
        warc.unchunked(body[:100] + body[101:])
