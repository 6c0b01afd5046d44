"""The manifest, the source audit and the fingerprints against plain versions, on made-up texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from billwright.llm import divergence, fingerprints, manifest

SCHEMA = ("doc_id long, source string, lang string, n_chars long, text string, found long, "
          "tree string, place long, rank string")


@pytest.fixture(scope="module")
def rows():
    """Rows with nulls in each column, a repeated id, repeated rows and columns of clashing names."""
    pick = random.Random(11)
    words = ["".join(pick.choices("aBcdé", k=pick.randint(1, 3))) for _ in range(120)]
    made = []
    for k in range(330):
        text = " 1,".join(pick.choices(words, k=pick.randint(0, 40)))
        lang = "en" if k < 200 else ["de", "fr", None, "only"][k % 4 if k < 329 else 3]
        lang = "de" if lang == "only" and k < 329 else lang
        made.append((k * 3 - 50, f"s{k % 4}" if k % 9 else None, lang, len(text) if k % 7 else None,
                     text if k % 11 else None, len(text) + (k % 5 == 0) if k % 7 else None,
                     "x", k, None))
    return made + [made[3], made[3], (made[4][0], *made[5][1:]), (None, *made[6][1:])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row, n_chars):
    values = (row[0], row[1], row[2], n_chars, row[4])
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels_above(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest(*below[k:k + 2]) for k in range(0, len(below), 2)])
    return levels


def climb(levels, place, found, proof):
    for level in levels[:-1]:
        other = level[place ^ 1:(place ^ 1) + 1]
        found = digest(*(other + [found] if place % 2 else [found] + other))
        proof += other
        place //= 2
    return found


def test_manifest_equals_trees_built_in_plain_python(docs, empty, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[2]].append(r)
    names = sorted(groups, key=lambda g: (g is not None, g or ""))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r, r[3])))
        trees[name] = levels_above([leaf_of(r, r[3]) for r in groups[name]])
    top = levels_above([trees[name][-1][0] for name in names])
    want = []
    for number, name in enumerate(names):
        for place, r in enumerate(groups[name]):
            proof = []
            folded = climb(trees[name], place, leaf_of(r, r[5]), proof)
            folded = climb(top, number, folded, proof)
            want.append((r[0], leaf_of(r, r[3]), trees[name][-1][0], top[-1][0], digest(*proof),
                         folded, folded == top[-1][0]))
    built = manifest.build_manifest(docs, found={"n_chars": "found"})
    got = manifest.verify_rows(built)
    assert built.root == top[-1][0]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert 0 < sum(w[-1] for w in want) < len(want)
    nothing = manifest.build_manifest(empty)
    assert nothing.root is None and manifest.verify_rows(nothing).count() == 0


def test_an_unchanged_copy_verifies_whatever_the_order_of_rows(docs):
    built = manifest.build_manifest(docs.repartition(7))
    assert built.root == manifest.build_manifest(docs.orderBy(F.desc("text"))).root
    assert manifest.verify_rows(built).where("not verified").isEmpty()
    assert built.root != manifest.build_manifest(docs.where("doc_id != 1")).root


def audit_in_plain_python(rows):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})
    for _, source, lang, _, text, *_ in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    found = []
    for lang, docs_with in held.items():
        kept = [t for t, n in docs_with.items() if n >= 10]
        own = {s: c for (name, s), c in counts.items() if name == lang}
        own[None] = sum(own.values(), Counter())
        share = {s: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept))
                     for t in kept} for s, c in own.items()}

        def price(a, b):
            return (a - b) ** 2 // (a + b)
        for s in own.keys() - {None}:
            pairs = [(-sum(price(share[s][t], share[o][t]) for t in kept), o)
                     for o in own.keys() - {s, None}]
            terms = [(-price(share[s][t], share[None][t]), t.encode()) for t in kept
                     if own[s][t] and share[s][t] > share[None][t]]
            found += [(lang, s, "pair", o, -v, k + 1) for k, (v, o) in enumerate(sorted(pairs))]
            found += [(lang, s, "term", t.decode(), -v, k + 1)
                      for k, (v, t) in enumerate(sorted(terms)[:10])]
    return found


def test_source_audit_equals_sums_over_all_terms(docs, empty, rows, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 16)
    monkeypatch.setattr(divergence, "HELD_TERMS", 50)
    got = sorted(map(tuple, divergence.audit_sources(docs).collect()))
    assert got == sorted(audit_in_plain_python(rows))
    assert {r[2] for r in got} == {"pair", "term"} and any(r[0] == "fr" for r in got)
    assert divergence.audit_sources(empty).count() == 0


def test_sources_without_kept_terms_are_at_distance_zero(spark):
    few = spark.createDataFrame([("x", "a", "one"), ("x", "b", None)],
                                "lang string, source string, text string")
    assert sorted(map(tuple, divergence.audit_sources(few).collect())) == [
        ("x", "a", "pair", "b", 0, 1), ("x", "b", "pair", "a", 0, 1)]


def test_joint_tables_price_large_levels_exactly():
    shares = np.random.default_rng(4).integers(1, 10**9, (200, 5))
    got = divergence.price_pairs(shares)
    for a in range(5):
        for b in range(5):
            want = sum((p - q) ** 2 // (p + q) for p, q in zip(
                shares[:, a].tolist(), shares[:, b].tolist(), strict=True))
            assert got[a, b] == want


def test_fingerprints_estimate_sets(spark):
    words = [f"w{k}" for k in range(9000)]
    texts = {"whole": words, "half": words[:4500], "few": words[:60], "most of few": words[:50],
             "other": words[::-1], "short": ["One", "two"], "short again": ["one", "Two"], "": []}
    rows = [(k, " ".join(v)) for k, v in texts.items()] + [("none", None)]
    made = {r[0]: r[1] for r in spark.createDataFrame(rows, "name string, text string").select(
        "name", fingerprints.fingerprint(F.col("text"))).collect()}
    prints = {k: fingerprints.unpack(v) for k, v in made.items()}
    assert made["short"] == made["short again"] and made["none"] == made[""] == ""
    alike, within = fingerprints.resemblance_of, fingerprints.containment_of
    assert alike(prints["whole"], prints["half"]) == pytest.approx(0.5, abs=0.15)
    assert within(prints["half"], prints["whole"]) == 1.0
    assert within(prints["whole"], prints["half"]) == pytest.approx(0.5, abs=0.15)
    assert alike(prints["few"], prints["most of few"]) == 46 / 56  # small sets are exact
    assert alike(prints["whole"], prints["other"]) == 0.0 == alike(prints["few"], prints[""])
    assert alike(prints[""], prints["none"]) == 1.0
    assert fingerprints.count_of(prints["whole"]) == pytest.approx(8996, rel=0.3)
    assert fingerprints.count_of(prints["few"]) == 56


def test_merged_fingerprints_are_those_of_all_texts(spark):
    pick = random.Random(2)
    rows = [(["a", "b", None][k % 3], " ".join(str(pick.randint(0, 900)) for _ in range(40)))
            for k in range(60)]
    known = spark.createDataFrame(rows, "source string, text string").repartition(4).withColumn(
        "fingerprint", fingerprints.fingerprint(F.col("text")))
    merged = fingerprints.merge_fingerprints(known, "source")
    own = {r["source"]: set() for r in known.collect()}
    for r in known.collect():
        own[r["source"]] |= set(fingerprints.unpack(r["fingerprint"]).tolist())
    # With 36 shingles each, every text's fingerprint is its whole set.
    assert {r["source"]: fingerprints.unpack(r["fingerprint"]).tolist()
            for r in merged.collect()} == {s: sorted(h)[:fingerprints.SIZE] for s, h in own.items()}
    counted = merged.select(fingerprints.distinct_shingles(F.col("fingerprint")),
                            fingerprints.resemblance(F.col("fingerprint"), F.col("fingerprint")),
                            fingerprints.containment(F.col("fingerprint"), F.col("fingerprint")))
    assert all(r[0] == pytest.approx(720, rel=0.3) and r[1] == r[2] == 1 for r in counted.collect())
    assert fingerprints.merge_fingerprints(known.limit(0), "source").count() == 0
