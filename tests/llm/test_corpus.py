"""Operators over the whole corpus: links, neighbours, shards, mixtures and packing.

All texts and vectors are made up for the tests.
"""

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from shoplens.llm import mixing, neighbour_graph, packing, queries, sharding, shingle_join
from shoplens.llm.text import mix
from shoplens.session import work_dir
from tests.llm import brute_force
from tests.llm.test_filters import documents, texts


def near_copies(seed, groups=6, size=12):
    """Groups of texts that drift apart word by word, so that links form chains."""
    rng = random.Random(seed)
    made = []
    for g in range(groups):
        words = [f"g{g}w{rng.randrange(10_000)}" for _ in range(rng.choice([3, 9, 40, 150, 400]))]
        for _ in range(size):
            made.append(" ".join(words))
            words = list(words)
            for _ in range(max(1, len(words) // 60)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(10_000)}"
    return made


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80), (1, 60)])
def test_components_equal_comparing_all_pairs(spark, size, percent):
    values = near_copies(size) + [None, "", " ", "A b", "a B", "a b c d"] + near_copies(9, 2)[:5]
    rows = [(i, t, "own") for i, t in enumerate(values)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in
             shingle_join.link_documents(docs, shingle_words=size, percent=percent).collect()}
    expected = brute_force.components([(i, t) for i, t, _ in rows], size, percent)
    assert found == expected
    kept = shingle_join.drop_near_copies(docs, shingle_words=size, percent=percent)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in expected.values()})


def test_one_row_of_each_component_stays(spark):
    text, other, third = (" ".join(f"{name}{i}" for i in range(50)) for name in "abc")
    rows = [(1, text), (1, text), (2, text + " end"), (None, text), (3, other), (None, third),
            (None, third), (None, third + " end"), (4, ""), (4, ""), (None, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = shingle_join.drop_near_copies(docs).collect()
    named = sorted((r.doc_id, r.text) for r in kept if r.doc_id is not None)
    assert named == [(1, text), (3, other), (4, "")]
    unnamed = [r.text for r in kept if r.doc_id is None]
    assert len(unnamed) == 3 and sum((t or "").startswith(third) for t in unnamed) == 1


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(4)
    bands = shingle_join.Bands(85)
    for size in [*range(1, 40), 100, 333, 1000]:
        for _ in range(20):
            own = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
            other = own[rng.permutation(len(own))[: -(-len(own) * 85 // 100)]]
            sets = [own, np.sort(other)]
            assert shingle_join.similar(*sets, 85)
            found, nodes = shingle_join.signatures(sets, np.array([1, 2]), bands)
            assert set(found[nodes == 1]) & set(found[nodes == 2])


def test_huge_sets_share_a_signature():
    own = np.unique(mix(np.arange(4_500_000, dtype=np.uint64)))
    found, nodes = shingle_join.signatures([own, own[50:]], np.array([1, 2]),
                                           shingle_join.Bands(85))
    assert len(np.intersect1d(found[nodes == 1], found[nodes == 2]))


@pytest.mark.parametrize("longest", [1, 1e4, 1e100])
def test_neighbours_reach_recall_with_copies_and_bad_vectors(spark, longest):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 16)) * rng.uniform(0.5, 2, (900, 1))
    vectors[100:400] = vectors[100]
    vectors[7] *= longest
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1020, [0.0] * 16), (1040, [None] * 16), (1060, [float("nan")] * 16),
             (1080, [1.0, 2.0]), (None, vectors[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in sorted(neighbour_graph.nearest(table, "id % 20 = 0", k=20, shard_rows=300).collect(),
                    key=lambda r: (r.query_id, r.rank)):
        found[r.query_id].append((r.vec_id, r.score))
    expected = brute_force.nearest([r for r in rows if r[0] != 1080], range(0, 900, 20), 20)
    assert found.keys() == expected.keys() and all(len(v) == 20 for v in found.values())
    hits = sum(len(dict(found[q]).keys() & dict(e).keys()) for q, e in expected.items())
    assert hits >= 0.95 * 20 * len(expected)
    assert all(v == sorted(v, key=lambda x: (-x[1], x[0])) for v in found.values())
    assert neighbour_graph.nearest(table.limit(0), "id % 20 = 0").isEmpty()


def test_shards_are_level_and_gapless(spark, tmp_path):
    docs = documents(spark, texts(8, 300))
    path = str(tmp_path / "map")
    rows = sharding.assign_shards(docs, 5, map_path=path).collect()
    places = defaultdict(list)
    for r in rows:
        places[r.shard].append(r.slot)
    assert len(rows) == docs.count()
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    # A new version moves what a sixth shard needs and leaves other slots alone.
    before = sharding.load_map(spark, path, 1)
    sharding.assign_shards(docs, 6, map_path=path, previous_version=1)
    after = sharding.load_map(spark, path, 2)
    assert {after[s] for s in after} == set(range(6)) and before.keys() == after.keys()
    assert sharding.assign_shards(docs.limit(0), 5).isEmpty()


def test_the_applied_slot_map_is_stored(spark, tmp_path):
    documents(spark, texts(8, 60)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.document_shards(spark, str(tmp_path)).collect()
    [path] = Path(work_dir(spark), "runs").glob("shards-*/map")
    owners = sharding.load_map(spark, str(path), 1)
    assert rows and all(owners[r.virtual_slot] == r.shard for r in rows)


def test_editing_a_map_levels_shards_with_few_moves():
    rng = random.Random(7)
    sizes = {slot: rng.randint(1, 1000) for slot in range(2000)}
    first = sharding.edit_map({}, sizes, 8)
    grown = {slot: size * (3 if slot % 50 == 0 else 1) for slot, size in sizes.items()}
    second = sharding.edit_map(first, grown, 8)
    load = Counter()
    for slot, shard in second.items():
        load[shard] += grown[slot]
    assert max(load.values()) - min(load.values()) <= 1000
    assert sum(first[s] != second[s] for s in first) < 200


@pytest.mark.parametrize("weights", [None, {"a": 0.5, "b": 0.3, "c": 0.2},
                                     {"a": 0.9492, "b": 0.0354, "c": 0.0154}])
def test_every_prefix_of_the_mixture_is_within_a_block_of_its_weights(spark, weights):
    rng = random.Random(1)
    rows = [(i, rng.choices("abc", [8, 1, 1])[0], "x" * 10) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, slot string, text string")
    mixed = mixing.mix(docs, weights, source_col="slot", block_chars=10)
    order = sorted((r.schedule.slot, r.schedule.source, r.row.doc_id) for r in mixed.collect())
    assert sorted(d for _, _, d in order) == list(range(3000))
    shares = {r.source: r.share for r in mixing.source_shares(
        docs.groupBy(docs.slot.alias("source")).agg({"text": "count"})
            .selectExpr("source", "`count(text)` * 10 AS chars"), weights).collect()}
    lasts = min(Counter(r[1] for r in rows).values())
    done = Counter()
    for place, (slot, source, _) in enumerate(order):
        assert slot == place
        done[source] += 1
        if done[source] >= lasts:
            break
        assert all(abs(done[s] - (place + 1) * share) < 1 for s, share in shares.items())


def test_lanes_stay_within_a_block_of_their_weights_over_long_schedules(spark):
    shares = [0.0154, 0.0354, 0.9492]
    turns = [int(90_000 * share) for share in shares]
    slots = sorted((r.slot, r.lane, r.turn) for r in mixing.lane_schedule(
        spark, [5, 6, 7], mixing.lane_units(shares), turns).collect())
    done = [0, 0, 0]
    for place, (slot, lane, turn) in enumerate(slots):
        assert (slot, turn) == (place, done[lane - 5])
        done[lane - 5] += 1
        assert all(abs(n - (place + 1) * share) < 1 for n, share in zip(done, shares))
    assert all(n >= least for n, least in zip(done, turns))


@pytest.mark.parametrize("small, large_share", [(300, 0.9), (1500, 0.33)])
def test_many_small_sources_keep_their_share(spark, small, large_share):
    names = ["large"] * 6000 + [f"s{i % small}" for i in range(4 * small)]
    rows = [(i, name, "x" * 10) for i, name in enumerate(names)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    weights = {f"s{i}": (1 - large_share) / small for i in range(small)} | {"large": large_share}
    mixed = mixing.mix(docs, weights, block_chars=10).collect()
    assert sorted(r.row.doc_id for r in mixed) == list(range(len(rows)))
    order = [r.schedule.source for r in sorted(mixed, key=lambda r: r.schedule.slot)]
    assert len({r.schedule.slot for r in mixed}) == len(rows)
    for end in (100, 1000, 2000):
        done = Counter(order[:end])
        assert abs(done.pop("large") - large_share * end) <= 1 + 0.001 * end
        assert max(done.values()) <= (1 - large_share) / small * end + 2


def test_mixing_odd_tables(spark):
    docs = documents(spark, texts(3, 5))
    assert mixing.mix(docs).count() == docs.count()
    assert mixing.mix(docs.limit(0)).isEmpty()
    assert mixing.mix(docs, {}).count() == mixing.mix(docs, {"unknown": 1.0}).count() == docs.count()


def test_packed_texts_join_to_the_documents(spark):
    values = texts(2, 60) + ["w " * 64, "w " * 63, " w" * 200]
    rows = [(i, v) for i, v in enumerate(values)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    lengths = (16, 32, 64)
    packed = packing.pack(docs, lengths, window_bytes=20_000).collect()
    parts = defaultdict(dict)
    for r in packed:
        assert r.n_tokens <= r.length
        assert r.length == min(n for n in lengths if n >= r.n_tokens)
        for name, piece, text in zip(r.doc_ids, r.pieces, r.texts, strict=True):
            parts[name][piece] = text
    assert {i: "".join(t for _, t in sorted(p.items())) for i, p in parts.items()} == {
        i: v or "" for i, v in rows}
    words = sum(len((v or "").encode().split()) + 1 for v in values)
    assert sum(r.n_tokens for r in packed) == words
    assert packing.pack(docs.limit(0)).isEmpty()
