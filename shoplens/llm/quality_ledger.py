"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger keeps the measurements
and one failure bit per rule, without the text, so that policies (versioned
sets of enforced rules) are applied, compared and ablated later with bitwise
operations on the ledger alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import WordHashes, slices, windows

MEASURES = ["n_words", "word_chars", "n_symbols", "n_marks", "n_lines", "n_dup_lines",
            "n_repeat_words"]

# Rule name -> SQL condition on the measurements under which a document fails.
# Integer arithmetic only, so that a boundary case is decided exactly. The bit
# of a rule is its place here: add new rules at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "exclamations": "100 * n_marks > 30 * n_words",
    "repeated_lines": "n_dup_lines > 5 AND 100 * n_dup_lines > 30 * n_lines",
    "long_words": "word_chars > 25 * n_words",
}
BASE_RULES = ("few_words", "repeated_words")

# Policy version -> rules enforced from that version on.
POLICIES = {
    1: BASE_RULES,
    2: (*BASE_RULES, "symbols", "exclamations", "repeated_lines", "long_words"),
}

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))


def _repeated_words(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Words inside three-word windows that occur twice or more in their own document."""
    out = np.zeros(len(counts), np.int64)
    if len(hashes) < 3:
        return out
    document = np.repeat(np.arange(len(counts)), counts)
    whole = np.flatnonzero(document[2:] == document[:-2])
    keys = windows(hashes, 3)[whole] ^ (document[whole].astype(np.uint64)
                                        * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[whole[repeated] + k] = True
    return np.bincount(document[covered], minlength=len(counts)).astype(np.int64)


def measure(texts: list[bytes], hashes: WordHashes) -> dict[str, np.ndarray | list[int]]:
    """The measurements of each text."""
    words = [t.split() for t in texts]
    flat, counts = hashes.flat(words)
    lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
    return {
        "n_words": counts,
        "word_chars": [len(t.translate(None, SPACES + CONTINUATION)) for t in texts],
        "n_symbols": [len(t) - len(t.translate(None, SYMBOLS)) for t in texts],
        "n_marks": [t.count(b"!") for t in texts],
        "n_lines": [len(x) for x in lines],
        "n_dup_lines": [len(x) - len(set(x)) for x in lines],
        "n_repeat_words": _repeated_words(flat, counts),
    }


def _measures(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    hashes = WordHashes()
    for column in columns:
        parts = [measure(texts, hashes) for _, texts in slices(column)]
        yield pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.asarray(p[m], np.int64) for p in parts])
                      if parts else np.empty(0, np.int64)) for m in MEASURES], MEASURES)


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, measurements, failures): one row per row of `docs`, failures with bit i for rule i.

    A NULL text counts as empty and fails the word-count rule; repeated rows
    stay; columns other than the two named ones are not read. No rows, no rows.
    """
    def measures(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _measures(columns)

    udf = F.arrow_udf(measures, ", ".join(f"{m} long" for m in MEASURES))
    measured = (docs.select(F.col(id_col), F.col(text_col).alias("_text"))
                    .select(id_col, udf("_text").alias("_m")).select(id_col, "_m.*"))
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0))
            for bit, condition in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("long"))


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def apply_policy(rows: DataFrame, version: int) -> DataFrame:
    """The ledger with `policy` and `kept`: no rule that the policy enforces has failed."""
    enforced = F.lit(mask(POLICIES[version])).cast("long")
    return (rows.withColumn("policy", F.lit(version))
                .withColumn("kept", F.col("failures").bitwiseAND(enforced) == 0))


def ablation(rows: DataFrame, version: int) -> DataFrame:
    """(rule, failed, rejected_alone): what each rule of a policy rejects, and what only it rejects.

    The ledger shrinks to one row per combination of failed rules before
    anything else, at most two to the number of rules.
    """
    enforced = mask(POLICIES[version])
    combos = (rows.groupBy(F.col("failures").bitwiseAND(F.lit(enforced).cast("long")).alias("f"))
                  .agg(F.count(F.lit(1)).alias("n")))
    counts = []
    for rule in POLICIES[version]:
        bit = F.lit(mask((rule,))).cast("long")
        failed = F.coalesce(F.sum(F.when(F.col("f").bitwiseAND(bit) != 0, F.col("n"))), F.lit(0))
        alone = F.coalesce(F.sum(F.when(F.col("f") == bit, F.col("n"))), F.lit(0))
        counts.append(F.struct(F.lit(rule).alias("rule"), failed.alias("failed"),
                               alone.alias("rejected_alone")))
    return combos.agg(F.array(*counts).alias("r")).select(F.inline("r"))
