"""Repeated passages, dataset manifests and conversation tries.

Texts and conversations are made up for the tests.
"""

import random

import pytest

from shoplens.llm import conversation_trie, manifest, repeated_passages
from tests.llm import brute_force
from tests.llm.test_filters import documents, texts


def passages(seed, count=60):
    """Texts that share passages, repeat themselves, and differ by one word."""
    rng = random.Random(seed)
    shared = [[f"p{rng.randrange(40)}" for _ in range(rng.choice([4, 9, 10, 11, 35, 90]))]
              for _ in range(6)]
    made = []
    for _ in range(count):
        words = [f"w{rng.randrange(10 ** rng.randint(1, 6))}" for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            at = rng.randint(0, len(words))
            words[at:at] = rng.choice(shared)
        made.append("\n ".join(words))
    return made + ["same " * 50, "a b " * 30, "once " * 9]


@pytest.mark.parametrize("size, shortest", [(10, 3), (35, 16), (3, 16), (1, 1)])
def test_kept_words_equal_counting_all_windows(spark, monkeypatch, size, shortest):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 2000)
    docs = documents(spark, passages(size) + texts(2, 20))
    rows = repeated_passages.drop_repeats(docs, size, shortest=shortest).collect()
    expected = brute_force.without_repeats([r.text for r in docs.collect()], size)
    assert any(removed for _, removed, _ in expected)
    assert sorted((r.doc_id or -1, r.n_words, r.n_removed, r.text) for r in rows) == sorted(
        (d.doc_id or -1, *e) for d, e in zip(docs.collect(), expected))


def test_repeats_of_odd_tables(spark):
    docs = documents(spark, [None, "", "one two"])
    assert [r.n_removed for r in repeated_passages.drop_repeats(docs).collect()] == [0, 0, 0]
    assert repeated_passages.drop_repeats(docs.limit(0)).isEmpty()


def turns(spark, conversations):
    """Turns with an unordered numbering that starts at NULL, and a column of a clashing name."""
    rows = [(name, place or None, role, text, "own") for name, said in conversations.items()
            for place, (role, text) in enumerate(said)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, "
                                       "path string")


@pytest.mark.parametrize("block_rows, last_block", [(10_000, 20_000), (3, 12)])
def test_trie_equals_listing_every_prefix(spark, monkeypatch, block_rows, last_block):
    rng = random.Random(5)
    said = {}
    for name in range(120):
        start = list(said[rng.choice(list(said))]) if said and rng.random() < 0.8 else []
        more = [(rng.choice("ab"), rng.choice(["", "yes", "no no", "a b\tc"]))
                for _ in range(rng.choice([0, 0, 1, 2, 5]))]
        said[name] = start[:rng.randint(0, len(start))] + more
    said[500] = [("user", f"turn {i}") for i in range(300)]
    said[501] = said[500][:200]
    monkeypatch.setattr(conversation_trie, "LAST_BLOCK", last_block)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", block_rows)
    try:
        names = spark.createDataFrame([(n,) for n in said], "conv_id long")
        found = conversation_trie.prefix_nodes(turns(spark, said), names).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((tuple(r) for r in found), key=str) == brute_force.trie(said)


def test_odd_conversations(spark):
    rows = [(1, None, None, None), (1, 1, "a", "x"), (2, 1, "", ""), (2, 2, "a", "x"),
            (None, 1, "a", "x"), (3, 1, "a", "x"), (3, 1, "a", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    expected = brute_force.trie({1: [("", ""), ("a", "x")], 2: [("", ""), ("a", "x")],
                                 3: [("a", "x"), ("a", "x")]})
    found = conversation_trie.prefix_nodes(table).collect()
    assert sorted((tuple(r) for r in found), key=str) == expected
    assert conversation_trie.prefix_nodes(table.limit(0)).isEmpty()


def records(count, sources):
    """Documents of several sources, one of them holding half of all."""
    rng = random.Random(count)
    return [(i, None if i % 50 == 7 else f"s{rng.randrange(sources) if i % 2 else 0}",
             rng.choice([None, "en", "ü"]), rng.choice([None, 3]), f"text {i} ü")
            for i in range(count)]


RECORD = "doc_id long, source string, lang string, n_chars int, text string"


@pytest.mark.parametrize("count, sources", [(9000, 3), (60, 40), (1, 1)])
def test_witnesses_equal_those_of_one_tree(spark, tmp_path, count, sources):
    rows = records(count, sources)
    docs = spark.createDataFrame(rows, RECORD)
    manifest.append(docs, str(tmp_path / "m"))
    changed = {r.leaf: "0" * 64 for r in docs.where("doc_id % 5 = 0")
               .select(manifest.digest().alias("leaf")).collect()}
    found = manifest.prove(spark, str(tmp_path / "m"),
                           spark.createDataFrame(list(changed.items()), "leaf string, found string"))
    expected = brute_force.merkle([(r[0], r[1], r) for r in rows], changed)
    result = found.collect()
    assert sorted((tuple(r)[:-1] for r in result), key=str) == expected
    assert all(r.verified == (r.leaf not in changed) for r in result)


def test_appended_documents_extend_the_witnesses(spark, tmp_path):
    rows = records(9000, 3) + [(9001, "new", None, None, None)]
    path = str(tmp_path / "m")
    for start, end in [(0, 1), (1, 4500), (4500, 9001)]:
        manifest.append(spark.createDataFrame(rows[start:end], RECORD), path)
    found = manifest.prove(spark, path).collect()
    expected = brute_force.merkle([(r[0], r[1], r) for r in rows], {})
    assert sorted((tuple(r)[:-1] for r in found), key=str) == expected
    assert all(r.verified for r in found)


def test_manifests_of_odd_tables(spark, tmp_path):
    rows = [(None, None, None, None, None), (None, None, None, None, ""), (1, "", None, 1, "a"),
            (1, "", None, 1, "a"), (1, "a", None, 1, "a")]
    docs = spark.createDataFrame(rows, RECORD)
    manifest.append(docs, str(tmp_path / "m"))
    found = manifest.prove(spark, str(tmp_path / "m")).collect()
    expected = brute_force.merkle([(r[0], r[1], r) for r in rows], {})
    assert sorted((tuple(r)[:-1] for r in found), key=str) == expected
    manifest.append(docs.limit(0), str(tmp_path / "none"))
    assert manifest.prove(spark, str(tmp_path / "none")).isEmpty()
