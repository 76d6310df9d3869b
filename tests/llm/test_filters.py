"""Per-document operators: quality, toxicity, secrets, URLs and language-model scores.

Texts, credentials and URLs are made up for the tests.
"""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shoplens.llm import lm_scoring, quality_ledger, secret_scan, text, toxicity, url_filter
from shoplens.llm.queries import secret_spans
from tests.llm import brute_force

WORDS = ["stone", "River", "ümlaut", "a", "of", "tree|", "#tag", "100%", "light", "日本"]
DOCS = "doc_id long, text string, source string, severity string, _text string"


def texts(seed=1, count=40):
    rng = random.Random(seed)
    made = [None, "", " \t\n", "word", "a b", "a b c a b c", "x\n x\nx\n\nx", "\x0b\x0cpage\r\n",
            "long " * 30_000]
    for _ in range(count):
        line = " ".join(rng.choices(WORDS, k=rng.randint(1, 60)))
        made.append("\n".join([line] * rng.randint(1, 3) + rng.choices(WORDS, k=3)))
    return made + made[-2:]


def documents(spark, values):
    """Rows with repeated ids, and columns named like the operators' own."""
    rows = [(i // 2 if i % 7 else None, t, f"s{i % 3}" if i % 5 else None, "own", "own")
            for i, t in enumerate(values)]
    return spark.createDataFrame(rows, DOCS)


def test_quality_measurements_equal_plain_counting(spark):
    docs = documents(spark, texts())
    rows = quality_ledger.ledger(docs).collect()
    found = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
              bool(r.failures & quality_ledger.mask(quality_ledger.BASE_RULES))) for r in rows]
    expected = [(r.doc_id, *brute_force.quality(r.text)) for r in docs.collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert quality_ledger.ledger(docs.limit(0)).isEmpty()


def test_policies_and_ablation_read_the_ledger_alone(spark):
    few, repeated, symbols = (quality_ledger.mask((r,)) for r in
                              ("few_words", "repeated_words", "symbols"))
    rows = spark.createDataFrame([(0,), (few,), (few | repeated,), (symbols,)], "failures long")
    kept = [quality_ledger.apply_policy(rows, v).where("kept").count() for v in (1, 2)]
    assert kept == [2, 1]
    found = {r.rule: (r.failed, r.rejected_alone) for r in
             quality_ledger.ablation(rows, 2).collect()}
    assert found["few_words"] == (2, 1) and found["repeated_words"] == (1, 0)
    assert found["symbols"] == (1, 1) and found["long_words"] == (0, 0)


def test_severity_on_held_out_documents(spark):
    rng = random.Random(3)
    plain = [f"word{i}" for i in range(300)]
    harsh = ["dreadful", "vile", "rotten", "foul", "nasty", "grim"]
    rows = []
    for i in range(1200):
        toxic = i % 4 == 0
        words = rng.choices(plain, k=60) + (rng.sample(harsh, rng.randint(1, 6)) if toxic else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic), sum(w in harsh for w in words)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, harsh int")
    model = toxicity.fit(table, table.where("doc_id < 800").select("doc_id", "toxic"))
    scored = toxicity.score(table, model).where("doc_id >= 800").collect()
    right = sum(r.toxicity.rejected == bool(r.toxic) for r in scored)
    assert right >= 0.98 * len(scored)
    mean = {n: [r.toxicity.severity for r in scored if r.harsh == n] for n in (0, 1, 6)}
    none, one, six = (sum(v) / len(v) for v in mean.values())
    assert none < 0.2 < one < six
    assert model.thresholds == sorted(model.thresholds)


def test_severity_without_labels_or_text(spark):
    docs = documents(spark, [None, "", "vile"])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.fit(docs, labels), output="verdict")
    assert [r.verdict.rejected for r in scored.collect()] == [False] * 3
    assert scored.columns == [*docs.columns, "verdict"]


def secret_texts():
    return [None, "", "no secrets", 'token = "abcdefgh1234"', "PASSWORD: short", "api_key=" + "x" * 9,
            "password: token:abcdefghij", "é AKIA" + "Z9" * 8 + " and " + "0a" * 20,
            "secret=" + "ab" * 20 + " token='" + "k" * 8 + "'", "AKIAAKIA" + "Q" * 12,
            "x" * 40 + "deadbeef" * 4 + "g"]


def test_secret_spans_equal_plain_matching(spark, tmp_path):
    docs = documents(spark, secret_texts())
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = [(r.doc_id, r.n_assign, r.n_access, r.n_hex, r.base_sha256)
             for r in secret_spans(spark, str(tmp_path)).collect()]
    expected = [(r.doc_id, *brute_force.secrets(r.text)) for r in docs.collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_copied_examples_stay_and_live_secrets_are_redacted(spark):
    live, example = "q7" * 10, "demo" * 5
    rows = [(i, f"set token={example} here", f"owner{i}") for i in range(6)]
    rows += [(9, f"é token={live}; secret='{live}' end", "owner1"), (10, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs).collect()}
    assert clean[9] == "é token=[SECRET]; secret='[SECRET]' end"
    assert clean[0] == rows[0][1] and clean[10] is None and len(clean) == 8


URLS = [None, "", "no scheme", "HTTP://WWW.Example.com/en/x?q#f", "http://a.example.com/en/1",
        "http://example.com/fr/", "http://b.net/es/1", "http://net/fr/", "x://com", "a://b://c/d",
        "http://x.org/casino-night", "http://x.org/casinos", "http://x.org/free/win",
        "http://x.org/free/free", "http://x.org/freedom/winner"]


def test_url_rules_and_terms(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    rows = sorted(url_filter.judge_urls(pages).collect(), key=lambda r: r.page_id)
    for row, url in zip(rows, URLS, strict=True):
        host, path, rule, verdict = brute_force.host_rule(url, url_filter.RULES)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert verdict in (None, row.verdict)
    assert [r.verdict for r in rows[10:]] == ["block", "allow", "block", "allow", "allow"]


@pytest.mark.parametrize("frequent", [1 << 22, 60])
def test_word_scores_equal_plain_counting(spark, frequent):
    docs = documents(spark, texts(5)).coalesce(2)
    held_out = "coalesce(doc_id, 0) % 3 = 1"
    model, vocabulary = lm_scoring.train(docs.where(f"NOT {held_out}"), frequent=frequent)
    found = sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5))
                   for r in lm_scoring.score(docs, model, vocabulary).collect())
    rows = docs.selectExpr("doc_id", held_out, "text").collect()
    plain = brute_force.word_scores([(r[1], r[2]) for r in rows])
    assert found == sorted((r[0] or 0, *p[:3], round(p[3], 5)) for r, p in zip(rows, plain))


@pytest.mark.parametrize("frequent", [1, 30, 1 << 22])
def test_every_pair_counts_however_rare(spark, frequent):
    values = texts(6)
    docs = spark.createDataFrame(list(enumerate(values)), "doc_id long, text string").coalesce(2)
    train = docs.where("doc_id % 3 <> 1")
    found = {r.doc_id: r for r in
             lm_scoring.score(docs, *lm_scoring.train(train, frequent=frequent)).collect()}
    plain = brute_force.pair_scores([(i % 3 == 1, t) for i, t in enumerate(values)],
                                    lm_scoring.BACKOFF)
    # Only the counts of frequent words and pairs are rounded, to a factor of 2 ** 0.25.
    rounding = 1e-9 if frequent == 1 else 2 * math.log10(2 ** 0.25)
    assert all(abs(found[i].score - p) <= 1e-6 + rounding * found[i].n_tokens
               for i, p in enumerate(plain))


def test_counts_are_kept_in_a_few_bytes_and_not_in_rows(spark):
    rng = random.Random(4)
    docs = documents(spark, [" ".join(f"w{rng.randrange(3000)}" for _ in range(500))
                             for _ in range(120)])
    model, counted = lm_scoring.train(docs)
    rows = counted.where("pair").collect()
    assert len(rows) <= model.segments
    assert sum(r.total for r in rows) == model.tokens == 120 * 501
    assert sum(len(r.ngrams) + len(r.counts) for r in rows) < 8 * sum(r.different for r in rows)


def peak_bytes(work):
    tracemalloc.start()
    try:
        return work(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_a_stretch_takes_little_memory_per_token():
    rng = np.random.default_rng(5)
    values = [b" ".join(b"w%d" % n for n in rng.integers(0, 5000, 500)) for _ in range(400)]
    (tokens, sizes), peak = peak_bytes(lambda: lm_scoring.token_stream(values, text.WordHashes()))
    assert len(tokens) == sizes.sum() == 400 * 501 and peak < 36 * len(tokens)
    words, places = np.unique(tokens, return_inverse=True)
    model = lm_scoring.LanguageModel(words, np.full(len(words), 9), lm_scoring.CountFilter(9, 1.0),
                                     len(tokens), len(words), 1)
    stretch, peak = peak_bytes(lambda: lm_scoring.Stretch(words, places.astype(np.uint32), model))
    assert len(stretch.pairs) == len(set(zip(places, places[1:])) | {(places[-1], places[0])})
    assert peak < 100 * len(tokens)


def test_counts_are_added_up_range_by_range(monkeypatch):
    rng = np.random.default_rng(6)
    parts = [np.unique(rng.integers(0, 90_000, n, np.uint64), return_counts=True)
             for n in (1, 20_000, 40_000, 80_000)]
    plain = Counter()
    for ngrams, counts in parts:
        plain.update(dict(zip(ngrams.tolist(), counts.tolist())))
    monkeypatch.setattr(lm_scoring, "RANGE", 1000)
    (ngrams, sums), peak = peak_bytes(lambda: lm_scoring.add_counts(parts))
    assert list(zip(ngrams.tolist(), sums.tolist())) == sorted(plain.items())
    assert peak < 40 * len(ngrams)


def test_texts_are_scored_alike_however_they_are_grouped(spark, monkeypatch):
    docs = documents(spark, texts(7))

    def scores(rows):
        found = lm_scoring.score(rows, *lm_scoring.train(rows, frequent=30)).collect()
        return sorted((r.doc_id or 0, r.n_tokens, r.n_known, round(r.base_score, 5),
                       round(r.score, 5)) for r in found)

    whole = scores(docs.coalesce(1))
    monkeypatch.setattr(lm_scoring, "SEGMENT_BYTES", 4000)
    assert scores(docs.repartition(7)) == whole


def test_long_inputs_are_cut_between_texts(monkeypatch):
    monkeypatch.setattr(lm_scoring, "STRETCH_TOKENS", 50)
    values = texts(8)
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(values))), pa.array(values)],
                                       ["id", "text"])
    monkeypatch.setattr(lm_scoring, "slices", lambda column: text.slices(column, 100))
    parts = list(lm_scoring._stretches(iter([batch, batch])))
    assert len(parts) > 10 and [i for ids, _, _ in parts for i in ids.to_pylist()] \
        == 2 * list(range(len(values)))
    assert [n for _, _, sizes in parts for n in sizes] \
        == 2 * [len((t or "").encode().split()) + 1 for t in values]
    assert all(len(tokens) == sizes.sum() and tokens[-1] == lm_scoring.END
               for _, tokens, sizes in parts)


def test_the_model_prefers_text_in_its_own_order(spark):
    rng = random.Random(2)
    follow = {i: rng.sample(range(50), 2) for i in range(50)}

    def walk(length=200):
        at, out = rng.randrange(50), []
        for _ in range(length):
            out.append(f"w{at}")
            at = rng.choice(follow[at])
        return out

    train = spark.createDataFrame([(i, " ".join(walk())) for i in range(60)], "doc_id long, text string")
    fresh = [walk() for _ in range(10)]
    mixed = [rng.sample(w, len(w)) for w in fresh]
    asked = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(fresh + mixed)],
                                  "doc_id long, text string")
    scores = {r.doc_id: r.score for r in lm_scoring.score(asked, *lm_scoring.train(train)).collect()}
    assert all(math.isfinite(s) and scores[i] > scores[i + 10] + 50
               for i, s in scores.items() if i < 10)
