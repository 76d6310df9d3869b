"""Plain single-machine answers to compare the corpus operators with."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
KINDS = [
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*"""
                          r"""["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def quality(text: str | None) -> tuple:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    text = text or ""
    words = WORD.findall(text)
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            repeated_lines, len(covered),
            len(words) < 50 or 100 * len(covered) > 50 * len(words))


def shingles(text: str | None, size: int) -> frozenset:
    words = WORD.findall(lower(text))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1)))


def components(rows: list[tuple], size: int, percent: int) -> dict:
    """Row number to (set size, smallest id reachable) for (id, text) rows."""
    sets = [shingles(t, size) for _, t in rows]
    root = list(range(len(rows)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    holders: dict = {}
    for i, s in enumerate(sets):
        shared = Counter(j for x in s for j in holders.get(x, ()))
        for j, n in shared.items():
            if 100 * n >= percent * (len(s) + len(sets[j]) - n):
                root[find(i)] = find(j)
        for x in s:
            holders.setdefault(x, []).append(i)
    least: dict = {}
    for i, (name, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), name), name)
    return {i: (len(sets[i]), least[find(i)]) for i in range(len(rows))}


def secrets(text: str | None) -> tuple:
    """(n_assign, n_access, n_hex, checksum of the spans)."""
    spans, counts = [], []
    for order, (kind, pattern, group, least) in enumerate(KINDS):
        found = [m for m in pattern.finditer(text or "") if len(m[group]) >= least]
        counts.append(len(found))
        spans += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in found]
    joined = ",".join(s for _, _, s in sorted(spans))
    return (*counts, hashlib.sha256(joined.encode()).hexdigest())


def word_scores(rows: list[tuple[bool, str | None]]) -> list[tuple]:
    """(n_tokens, n_known, train_tokens, base score) for (held out, text) rows."""
    tokens = [[*WORD.findall(lower(t)), None] for _, t in rows]
    counts = Counter(w for (held_out, _), words in zip(rows, tokens) if not held_out for w in words)
    total, distinct = sum(counts.values()), len(counts)
    return [(len(words), sum(w in counts for w in words), total,
             sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
            for words in tokens]


def pair_scores(rows: list[tuple[bool, str | None]], backoff: float) -> list[float]:
    """Each text's log10 probability by exact pair and word counts, for (held out, text) rows."""
    tokens = [[None, *WORD.findall(lower(t)), None] for _, t in rows]
    words = Counter(w for (held_out, _), ws in zip(rows, tokens) if not held_out for w in ws[1:])
    pairs = Counter(p for (held_out, _), ws in zip(rows, tokens) if not held_out
                    for p in zip(ws, ws[1:]))
    total = sum(words.values()) + len(words) + 1
    return [sum(math.log10((1 - backoff) * pairs[a, b] / max(1, words[a])
                           + backoff * (words[b] + 1) / total) for a, b in zip(ws, ws[1:]))
            for ws in tokens]


def host_rule(url: str | None, rules: list[tuple[str, str, str]]) -> tuple:
    """(host, path, rule, the rule's verdict)."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split(r"[/?#]", rest, maxsplit=1)[0]
        path = re.split(r"[?#]", rest[len(host):], maxsplit=1)[0]
        host = lower(host)
    best = (None, None)
    for rule_host, rule_path, verdict in rules:
        if ((host == rule_host or host.endswith("." + rule_host)) and path.startswith(rule_path)
                and len(rule_host + rule_path) > len(best[0] or "")):
            best = rule_host + rule_path, verdict
    return host, path, *best


def nearest(rows: list[tuple], queries: list, k: int) -> dict:
    """Query id to its k nearest (id, inner product) among valid vectors."""
    valid = [(i, v) for i, v in rows if i is not None and v is not None
             and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    vectors = dict(valid)
    return {q: sorted(((i, math.fsum(a * b for a, b in zip(vectors[q], v)))
                       for i, v in valid if i != q), key=lambda x: (-x[1], x[0]))[:k]
            for q in queries if q in vectors}


def without_repeats(values: list[str | None], size: int) -> list[tuple]:
    """(words, removed words, text of the kept words) for each text."""
    found = [WORD.findall(t or "") for t in values]
    windows = Counter(tuple(w[i:i + size]) for w in found for i in range(len(w) - size + 1))
    made = []
    for words in found:
        gone = {i + k for i in range(len(words) - size + 1)
                if windows[tuple(words[i:i + size])] > 1 for k in range(size)}
        made.append((len(words), len(gone),
                     " ".join(w for i, w in enumerate(words) if i not in gone)))
    return made


def trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Rows of the trie of (role, text) sequences, by listing every prefix."""
    members: dict = {}
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(name)
    rows = []
    for node, names in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        parents = {n[:-1] for n in below if n}
        ends = sorted(n for n in names if len(conversations[n]) == len(node))
        rows.append((min(names), len(node), min(members[node[:-1]]) if node else None, len(names),
                     len(children), sum(n not in parents for n in below),
                     sum((len(members[n]) - 1) * len(WORD.findall(n[-1][1])) for n in below if n),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def merkle(rows: list[tuple], changed: dict, width: int = 16) -> list[tuple]:
    """(id, leaf, subroot, root, proof, folded root) for (id, source, fields) rows.

    `changed` maps a leaf to the digest it was found under.
    """
    def joined(parts: list[str]) -> str:
        return hashlib.sha256("".join(parts).encode()).hexdigest()

    def tree(nodes: list[str]) -> tuple[str, list[list]]:
        paths, of = [[] for _ in nodes], list(range(len(nodes)))
        while len(nodes) > 1:
            runs = [nodes[i:i + width] for i in range(0, len(nodes), width)]
            for leaf, at in enumerate(of):
                paths[leaf].append((runs[at // width], at % width))
                of[leaf] = at // width
            nodes = [joined(run) for run in runs]
        return nodes[0], paths

    sources: dict = {}
    for name, source, fields in rows:
        leaf = joined(["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])
        sources.setdefault(source, []).append((name is not None, name or 0, leaf, name))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    made = {s: tree([leaf for *_, leaf, _ in sorted(sources[s], key=lambda r: r[:3])])
            for s in order}
    root, above = tree([made[s][0] for s in order])
    found = []
    for source, top in zip(order, above):
        subroot, paths = made[source]
        for (*_, leaf, name), path in zip(sorted(sources[source], key=lambda r: r[:3]), paths):
            node, siblings = changed.get(leaf, leaf), []
            for run, at in path + top:
                siblings += run[:at] + run[at + 1:]
                node = joined(run[:at] + [node] + run[at + 1:])
            found.append((name, leaf, subroot, root, joined(siblings), node))
    return sorted(found, key=str)
