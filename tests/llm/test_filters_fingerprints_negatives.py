"""Filter audit, SimHash groups and hard negatives against brute-force versions.

All rows and texts are made up here.
"""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np
import pytest
import xxhash

from petalflow.llm import filter_audit, fingerprints, hard_negatives

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()
ODD = [None, "", " ", "\n\t", "word", "two words", "Éa é 中文", "x" * 30_000, "1 2 3\n\n4"]


def test_every_order_of_filters_equals_running_them(spark):
    rng = random.Random(1)
    texts = list(ODD)
    for _ in range(150):
        few = rng.random() < 0.4
        words = [rng.choice(WORDS) + ("" if few else str(rng.randrange(1000))) for _ in range(rng.choice([20, 199, 200, 260]))]
        text = " ".join(words) + rng.choice(["", "", " $", "|"])
        texts += [text.upper() if rng.random() < 0.2 else text] * rng.choice([1, 1, 1, 4])
    docs = [(i, t, rng.choice(["en", "de", "", None]), "x") for i, t in enumerate(texts)]
    rng.shuffle(docs)
    marks = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(texts), 2)}

    def fails(i, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                "E": any((t or "") == text for t in texts[:i])}

    failed = {i: {c for c, bad in fails(i, t or "").items() if bad} for i, t in enumerate(texts)}
    want, shapley = [], {}
    for part in ("en", "de", ""):
        own = [i for i, _, lang, _ in docs if (lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, c in enumerate(order, 1):
                gone = [i for i in left if c in failed[i]]
                left = [i for i in left if c not in failed[i]]
                shapley[part, c] = shapley.get((part, c), 0) + len(gone)
                want.append((part, order, step, len(left), len(gone), sum(c in failed[i] for i in own) - len(gone),
                             sum(failed[i] == {c} for i in own), *(sum(marks.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1))))
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()] * 2, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(spark.createDataFrame(docs, "doc_id long, text string, lang string, part string"), labels)
    assert {tuple(r) for r in found.collect()} == {(*w, shapley[w[0], w[1][w[2] - 1]]) for w in want}
    assert found.count() == len(want) == 3 * 120 * 5


def reference_print(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: list[int]) -> list[int]:
    found = list(range(len(prints)))
    near = [[b for b, y in enumerate(prints) if (x ^ y).bit_count() <= 3] for x in prints]
    while (best := [min(found[b] for b in own) for own in near]) != found:
        found = best
    return found


def test_fingerprint_groups_equal_all_pairs(spark):
    rng = random.Random(2)
    texts = ODD * 2
    for _ in range(30):
        base = [rng.choice(WORDS) for _ in range(rng.choice([3, 30, 400]))]
        for _ in range(rng.choice([1, 5, 12])):
            base[rng.randrange(len(base))] = rng.choice(WORDS)
            texts.append(" ".join(base))
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, print int")
    prints = [reference_print(t) for t in texts]
    found = fingerprints.group_by_fingerprint(rows).collect()
    assert {tuple(r) for r in found} == {(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, groups(prints)))}
    assert len({r.component_id for r in found}) < len({r.fingerprint for r in found})


@pytest.mark.parametrize("group", [4096, 20])
def test_close_prints_join_what_differs_in_three_bits(spark, monkeypatch, group):
    monkeypatch.setattr(fingerprints, "GROUP", group)  # 20: keys get longer, as they do for huge groups
    rng = random.Random(3)
    prints = {0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(50))}
    for seed in sorted(prints)[:12]:
        for _ in range(40):
            seed ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 4])))
            prints.add(seed)
    prints = sorted(prints)
    table = spark.createDataFrame([(fingerprints.signed(p),) for p in prints], "print long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in fingerprints.close_prints(table).collect()]
    found = {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    want = groups(prints)
    assert [found[p] for p in prints] == [prints[g] for g in want] and len(set(want)) > 60


def test_hard_negatives_equal_all_scores(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD", 1000)  # several shards and blocks
    monkeypatch.setattr(hard_negatives, "ANCHORS", 10)
    rng = np.random.default_rng(4)
    centres = rng.integers(-40, 40, (6, 12))
    vectors = centres[rng.integers(0, 6, 700)] + rng.integers(-12, 12, (700, 12))
    vectors[300:340] = vectors[0]  # ties
    labels = np.where(rng.random(700) < 0.3, rng.integers(0, 6, 700), 3)  # a label with most rows
    rows = [(i, v.tolist(), int(n)) for i, (v, n) in enumerate(zip(vectors, labels))]
    odd = [(700, None, 1), (720, [], 1), (740, [1] * 12, None), (760, [5], 1), (0, vectors[0].tolist(), int(labels[0])), (None, [1] * 12, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, label long")
    want = set()
    for a in range(0, 700, 20):
        scores = vectors @ vectors[a]
        order = np.lexsort((np.arange(700), -scores))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:5]:
            band = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            want |= {(a, int(p), k, int(n), int(scores[p]), int(scores[n])) for k, n in enumerate(band, 1)}
    found = hard_negatives.mine_negatives(table, table.where("vec_id % 20 = 0")).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 300
