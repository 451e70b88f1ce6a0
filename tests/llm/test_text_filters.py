"""Filter audit, quality rules and periodic runs against plain Python on small tables that the tests make up."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from enerlake.llm.filter_audit import failure_counts, order_effects
from enerlake.llm.periodic_runs import lyndon_array, periodic_runs, runs
from enerlake.llm.quality_rules import at_most, ruled, text_counts

SCHEMA = "doc_id long, text string, source string, lang string, row_no string, n string, failed string"
LABELS = "doc_id long, quality int, toxic int, text string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    dice = random.Random(5)
    word = lambda n: "".join(dice.choice("abcdefgh") for _ in range(n))
    plain = [" ".join(word(5) for _ in range(dice.randint(30, 90))) for _ in range(30)]
    capital = [t.upper() for t in plain[:5]]
    symbols = [t.replace(" ", " # ") for t in plain[5:10]]
    loops = [" ".join([t[:40]] * 9) + "\n" + t for t in plain[10:20]]
    lines = ["\n".join([t, "", "  ", t[:30], t[:30], t]) for t in plain[20:24]]
    odd = [None, "", " \n\t ", "é", "a b a b", "x " * 5000, "x  y\n" * 700, plain[0] + " "]
    return [*plain, *capital, *symbols, *loops, *lines, *odd, *plain[:9], *odd, *capital[:2], *plain[:3]]


@pytest.fixture(scope="module")
def docs(spark):
    """Three sources (one null); columns have names that the operators use themselves."""
    rows = [(2 * i, t, (None, "a", "b")[i % 3], (None, "en")[i % 2], "x", "y", "z") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def failed_filters(texts: dict[int, str]) -> dict[int, str]:
    seen, out = set(), {}
    for i, t in sorted(texts.items()):
        w = WORD.findall(t)
        out[i] = "".join(x for x, fails in zip("ABCDE", (
            len(w) < 50, 100 * len(set(w)) < 65 * len(w), 100 * len(re.findall("[A-Z]", t)) > 5 * len(t), re.search("[#$%&*|]", t), t in seen)) if fails)
        seen.add(t)
    return out


def test_every_order_of_filters(spark, docs):
    rows = docs.collect()
    labels = {r["doc_id"]: (k % 2, (k // 2) % 2) for k, r in enumerate(rows) if k % 5}
    table = spark.createDataFrame([(i, *x, "t") for i, x in labels.items()] + [(None, 1, 1, "t"), (10**9, 1, 1, "t")], LABELS)
    failed = failed_filters({r["doc_id"]: r["text"] or "" for r in rows})
    assert set("".join(failed.values())) == set("ABCDE")
    parts = {r["doc_id"]: r["source"] or "" for r in rows}
    expected = {}
    for order in map("".join, permutations("ABCDE")):
        for part in set(parts.values()):
            left = {i for i in failed if parts[i] == part}
            for step, letter in enumerate(order, 1):
                fails = {i for i in failed if parts[i] == part and letter in failed[i]}
                gone = fails & left
                left = left - gone
                expected[part, order, step] = [
                    len(left), len(gone), len(fails - gone), sum(failed[i] == letter for i in fails),
                    sum(labels.get(i, (0, 0))[0] for i in gone), sum(labels.get(i, (0, 0))[1] for i in gone)]
    removals = Counter()
    for (part, order, step), values in expected.items():
        removals[part, order[step - 1]] += values[1]
    expected = {k: (*v, removals[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
    got = order_effects(failure_counts(docs, table), "ABCDE").collect()
    assert len(got) == len(expected)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected


def test_filters_on_repeated_ids_and_no_rows(spark):
    # made-up rows: one doc_id three times, no doc_id twice
    rows = spark.createDataFrame([(7, "same", "s"), (7, "same", "s"), (7, "other", "s"), (None, "same", "s"), (None, None, "s")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(7, 1, None), (7, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = sorted(map(tuple, failure_counts(rows, labels).collect()))
    assert got == [("s", 1, 3, 2, 2), ("s", 17, 2, 1, 1)]
    assert order_effects(failure_counts(rows.limit(0), labels), "ABCDE").count() == 0


def counts_of(text: str) -> tuple:
    w = WORD.findall(text)
    grams = list(zip(w, w[1:], w[2:]))
    often = Counter(grams)
    repeated = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(w) < 50 or 100 * len(repeated) > 50 * len(w))


def test_counts_of_texts(docs):
    expected = {r["doc_id"]: counts_of(r["text"] or "") for r in docs.collect()}
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert {r["doc_id"]: tuple(r[c] for c in columns) for r in text_counts(docs).collect()} == expected


def test_binomial_sum(spark):
    cases = [(k, n, p) for n in (1, 7, 300) for k in (0, 1, 5, 40) if k <= n for p in (0.01, 0.3)]
    for p in (0.01, 0.3):
        rows = spark.createDataFrame([(k, n) for k, n, q in cases if q == p], "k long, n long")
        for r in rows.withColumn("p", at_most(F.col("k"), F.col("n"), p)).collect():
            exact = sum(math.comb(r["n"], i) * p**i * (1 - p) ** (r["n"] - i) for i in range(r["k"] + 1))
            assert r["p"] == pytest.approx(exact, rel=1e-9)


def test_rules_reject_junk_and_keep_good_texts(spark):
    """Held-out documents: no stratum loses more good ones than allowed; one with few labels loses none to the rules."""
    dice = random.Random(8)
    word = lambda: "".join(dice.choice("abcdefgh") for _ in range(6))
    rows, labels = [], []
    for i in range(6000):
        junk, lang = i % 10 == 0, ("en", None)[i % 3 == 0]
        words = [word() + ("%%" if junk else "") for _ in range(55)]
        if i % 450 == 1:
            words[3] += "#" * 20  # a few good texts have symbols too
        rows.append((i, " ".join(words), lang if i % 50 else "rare"))
        if i % 2 or i % 20 == 0:
            labels.append((i, int(not junk)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    got = ruled(docs, spark.createDataFrame(labels, "doc_id long, quality int"), max_loss=0.05).collect()
    assert len(got) == len(rows) and not any(r["base_failed"] for r in got)
    lost = Counter((r["lang"], r["doc_id"] % 10 == 0) for r in got if not r["kept"])
    sizes = Counter((r["lang"], r["doc_id"] % 10 == 0) for r in got)
    for lang in ("en", None):
        assert lost[lang, True] == sizes[lang, True]
        assert lost[lang, False] <= 0.05 * sizes[lang, False]
    assert not lost["rare", True] and not lost["rare", False]
    assert ruled(docs.limit(0), spark.createDataFrame(labels[:9], "doc_id long, quality int")).count() == 0
    assert all(r["kept"] for r in ruled(docs, spark.createDataFrame([], "doc_id long, quality int")).collect())


def plain_runs(w, least):
    found = set()
    for s in range(len(w)):
        for q in range(1, (len(w) - s) // 2 + 1):
            if s and w[s - 1] == w[s - 1 + q]:
                continue
            e = s + q
            while e < len(w) and w[e] == w[e - q]:
                e += 1
            if e - s >= max(least, 2 * q) and all(any(w[x] != w[x + p] for x in range(s, e - p)) for p in range(1, q)):
                found.add((s, e - s, q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_lyndon_arrays_and_runs():
    dice = np.random.default_rng(4)
    for letters in (1, 2, 3, 6):
        for n in list(range(1, 30)) * 4:
            a = dice.integers(1, letters + 1, n)
            x = a.tolist()
            longest = [next((j for j in range(i + 1, n) if x[j:] < x[i:]), n) - i for i in range(n)]
            assert lyndon_array(a).tolist() == longest
            got = [(s - 1, length, q) for s, length, q in runs(np.concatenate([[0], a, [0]]), 2).tolist()]
            assert sorted(got, key=lambda r: (r[0], r[2])) == plain_runs(x, 2)


def test_runs_of_documents(spark, docs):
    expected = {}
    for r in docs.collect():
        w = WORD.findall(r["text"] or "")
        found = plain_runs(w[:900], 12) if len(w) < 900 else [(0, len(w), len(set(w)))]  # the long ones repeat as a whole
        gone = {i for s, length, q in found for i in range(s + q, s + length)}
        top = min(found, key=lambda f: (-f[1], f[0], f[2]), default=None)
        text = " ".join(x for i, x in enumerate(w) if i not in gone)
        digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
        expected[r["doc_id"]] = (len(found), *(top or (None,) * 3), top and 1000 * top[1] // top[2],
                                 digest("".join("%d,%d,%d\n" % f for f in found)), digest(text), text)
    assert sum(x[0] > 0 for x in expected.values()) > 10
    got = periodic_runs(docs, with_text=True)
    assert {r["doc_id"]: tuple(r)[2:] for r in got.collect()} == expected
    assert periodic_runs(docs.limit(0)).count() == 0
