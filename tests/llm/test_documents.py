"""Operators on documents against plain Python on small tables that the tests make up."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import mixed_sources, without_common_lines, without_near_copies
from enerlake.llm.exact_dedup import text_identities
from enerlake.llm.fingerprints import likeness, pairs_of, paragraph_digests, signed_digests, with_next_text
from enerlake.llm.html_text import main_text
from enerlake.llm.jaccard_join import alike, linked, may_be_alike, spread
from enerlake.llm.line_dedup import without_repeated_lines
from enerlake.llm.packing import hilbert_keys, packed
from enerlake.llm.quality import resampled
from enerlake.llm.quotations import conversations
from enerlake.llm.source_mix import mixed_words, target_words

SCHEMA = "doc_id long, text string, source string, row_no string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    random = np.random.default_rng(3)
    words = ["river", "Stone", "été", "market", "über", "light", "a", "of", "窓", "tower"]
    long = " ".join(random.choice(words, 3000))
    texts = [" ".join(random.choice(words, n)) for n in random.integers(1, 120, 40)]
    notice = "This long notice stands at the end of very many pages."
    texts += [t + "\n  " + notice.upper() + " \n" + t[:60] for t in texts[:8]]
    return [None, "", " \n ", "one", long, long + " end", long, *texts, *texts[:5], texts[9] + " more"]


@pytest.fixture(scope="module")
def docs(spark):
    """Ids rise by 3; a column has the name that operators use themselves."""
    rows = [(3 * i, text, f"s{i % 3}" if i % 7 else None, "other") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def texts_of(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_long_common_lines_stay_once(docs):
    texts, holders = texts_of(docs), defaultdict(set)
    key = lambda line: line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    expected = {}
    for i, text in texts.items():
        lines = text.split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        expected[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert sum(x[2] for x in expected.values()) > 0
    assert by_id(without_repeated_lines(docs), "text", "n_lines", "n_dropped") == expected


@pytest.mark.parametrize("block_chars", [7, 4096])
def test_equal_texts_get_one_identity(docs, block_chars):
    groups = defaultdict(list)
    for i, text in texts_of(docs).items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(i)
    expected = {i: (min(g), len(g)) for g in groups.values() for i in g}
    assert by_id(text_identities(docs, block_chars), "keep_id", "group_size") == expected


def test_links_equal_brute_force(docs):
    fold = {c: c + 32 for c in range(65, 91)}
    sets = {}
    for i, text in texts_of(docs).items():
        words = WORD.findall(text.translate(fold))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert by_id(linked(docs), "n_shingles", "component_id") == {i: (len(sets[i]), group[i]) for i in sets}


def test_large_group_of_near_copies_is_linked_as_by_comparing_all_pairs(spark):
    """Made-up copies of one text with up to four words changed: some link with the original, some only with each other, some with none."""
    random = np.random.default_rng(5)
    original = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(150):
        copy = list(original)
        for at in random.integers(0, 120, random.integers(0, 5)):
            copy[at] = f"x{random.integers(0, 3)}"
        texts.append(" ".join(copy))
    sets = [{tuple(w[k:k + 3]) for k in range(118)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < 100
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert by_id(linked(docs, 3, 90), "n_shingles", "component_id") == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_suffix_filter_keeps_all_alike_sets():
    random = np.random.default_rng(3)
    for size in (1, 40, 900, 100_000):  # the last has ranges with over 255 members
        one = np.unique(random.integers(0, 1 << 64, size, dtype=np.uint64))
        for changed in (0, size // 30, size // 20, size // 2):
            other = np.unique(np.concatenate([one[changed:], random.integers(0, 1 << 64, changed, dtype=np.uint64)]))
            if alike(one.tobytes(), other.tobytes(), 90):
                assert may_be_alike(spread(one), spread(other), 90)
    assert not may_be_alike(spread(one), spread(other), 90)


def test_packing_keeps_every_token_once(docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), length=256).collect():
        assert zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"]
        pieces[r["doc_id"]].append((r["start"], r["ids"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in texts_of(docs).items():
        assert [x for _, ids in sorted(pieces[i]) for x in ids] == tokenizer.encode(text, add_special_tokens=False).ids + [1]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256 and end & end - 1 == 0


def test_hilbert_neighbours_are_one_step_apart():
    points = np.array([[x, y, z] for x in range(8) for y in range(8) for z in range(8)])
    keys = hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_mix_comes_near_its_targets(docs):
    assert target_words([10, 100, 0], [5, 1, 1]) == [30, 80, 0]
    rows, pieces = mixed_words(docs, block_words=8)
    taken = by_id(rows.join(pieces.groupBy("row_no").agg(F.sum("words").alias("n")), "row_no", "left"), "size", "target", "n")
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    total, target = Counter(), {}
    for i, text in texts_of(docs).items():
        size, aim, n = taken[i]
        assert size == len(WORD.findall(text)) and 0 <= (n or 0) <= 3 * size
        total[source[i]] += n or 0
        target[source[i]] = aim
    assert all(abs(total[s] - target[s]) <= 40 for s in target)


def test_next_text_and_likeness(docs):
    texts = sorted(texts_of(docs).items(), reverse=True)
    rows = with_next_text(docs.select(F.col("doc_id").alias("row_no"), "doc_id", F.coalesce("text", F.lit("")).alias("text")), slice_docs=4)
    assert by_id(rows, "next_text") == {i: (texts[(k + 1) % len(texts)][1],) for k, (i, _) in enumerate(texts)}
    pairs = rows.select("row_no", F.lit("next").alias("kind"), paragraph_digests(F.col("text")).alias("one"), paragraph_digests(F.col("next_text")).alias("other"))
    expected = {r["row_no"]: 1 - len(set(r["one"]) ^ set(r["other"])) / max(1, len(r["one"]) + len(r["other"])) for r in pairs.collect()}
    assert {r["row_no"]: r["likeness"] for r in likeness(pairs, width=2).collect()} == pytest.approx(expected)


def test_texts_compared_again_are_shuffled_once(spark, scratch):
    spark.range(9).selectExpr("id AS row_no", "'next' AS kind", "array(id, 1L) AS one", "array(id) AS other").write.parquet(f"{scratch}/pairs")
    pairs = spark.read.parquet(f"{scratch}/pairs")
    again = signed_digests(pairs_of(pairs, pairs.where("row_no < 2").select("row_no", "kind")))
    assert sorted(map(tuple, again.collect())) == [(i, "next", d, n) for i, d, n in [(0, 0, -1), (0, 0, 1), (0, 1, 1), (1, 1, -1), (1, 1, 1), (1, 1, 1)]]
    plan = signed_digests(pairs_of(pairs.hint("merge"), pairs.select("row_no", "kind")))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 2  # one for the lists, one for the keys


def test_short_texts_and_lines_without_sentences_have_several_digests(spark):
    random = np.random.default_rng(4)
    word = lambda: "".join(random.choice(list("abcdefghijklmnop"), 6))
    texts = [" ".join(word() for _ in range(n)) for n in (6, 12, 40, 3000)] + ["".join(map(chr, random.integers(0x4E00, 0x9000, 3000)))]
    rows = [(i, t, t[:len(t) // 2] + "#" * 9 + t[::-1][:len(t) // 2], "New start " + t) for i, t in enumerate(texts)]
    found = spark.createDataFrame(rows, "i int, text string, edited string, later string").select("i", *(paragraph_digests(F.col(c)).alias(c) for c in ("text", "edited", "later")))
    for r in found.collect():
        assert len(r["text"]) > 2 and set(r["text"]) & set(r["edited"])
        if r["i"] == 3:  # an insertion changes few digests of a long line
            assert len(set(r["text"]) & set(r["later"])) > 0.7 * len(r["text"])


def test_unlike_documents_are_rejected(spark):
    # made-up junk among plain sentences
    good = [(i, f"The {w} stands near the old river and the market of the town.", None, None) for i, w in enumerate(["tower", "stone", "light", "bridge"] * 25)]
    junk = [(1000 + i, "$$$ BUY!!! ### NOW!!! " * 10, None, None) for i in range(10)]
    rows = spark.createDataFrame(good + junk, SCHEMA)
    kept = by_id(resampled(rows, rows.where("doc_id < 50")), "keep")
    assert not any(kept[i][0] for i, *_ in junk) and sum(kept[i][0] for i, *_ in good) >= 98


def test_replies_form_conversations(spark):
    # made-up messages
    rows = [(1, "Where is it?\nTell me"), (2, "Hello"), (3, "> where is it?\nHere."), (4, ">> Where is it?\n> Here.\nThanks"), (5, None), (6, "> never said\nOdd")]
    got = by_id(conversations(spark.createDataFrame(rows, "doc_id long, text string")), "conversation_id", "parent_id", "depth", "text")
    assert got == {1: (1, None, 0, "Where is it?\nTell me"), 2: (2, None, 0, "Hello"), 3: (1, 1, 1, "Here."), 4: (1, 3, 2, "Thanks"), 5: (5, None, 0, ""), 6: (6, None, 0, "Odd")}


def test_deeper_quotations_link_when_the_first_level_is_unknown(spark):
    # made-up messages
    rows = [(1, "Where is it?"), (2, "Hello"), (3, ">> Where is it?\n> \nThanks"), (4, ">>> Hello\n>> Where is it?\n> never said\nOdd"), (5, ">> Hello\n>> Where is it?\n> Thanks\nBye")]
    got = by_id(conversations(spark.createDataFrame(rows, "doc_id long, text string")), "conversation_id", "parent_id")
    assert got == {1: (1, None), 2: (2, None), 3: (1, 1), 4: (1, 1), 5: (1, 3)}


def test_page_text_leaves_out_what_stands_beside_it():
    # a made-up page
    page = """<header><a href=x>Home</a></header><div class="cookie-notice">We use cookies</div><div class="post"><h2>T &eacute;</h2>
        <p>First para<br>more <a href=y>link</a> text.<p>Second one is long enough &lt;b&gt;.</div><div class="comments"><p>A reader's long remark on it.</div><footer>c"""
    assert main_text(page) == "T é\n\nFirst para more link text.\n\nSecond one is long enough <b>."
    assert [main_text(x) for x in (None, "", "plain", "<script>x</script>")] == ["", "", "plain", ""]


@pytest.mark.parametrize("around", ["article", "div"])
def test_page_text_has_all_parts_of_the_article(around):
    # a made-up page whose article stands in several containers of unlike density
    long, short = ["word " * 199 + f"end{i}" for i in range(5)], ["Some shorter words " * 5 + f"end{i}" for i in range(2)]
    items = [f"item {i}" for i in range(20)]
    page = (f"<nav><a href=x>Home</a></nav><{around}><h1>Title</h1><section>{''.join(f'<p>{t}</p>' for t in long)}</section><section>{''.join(f'<p>{t}</p>' for t in short)}"
            f"</section><ul>{''.join(f'<li>{t}</li>' for t in items)}</ul></{around}><div>Top</div><footer>{long[0]}</footer>")
    assert main_text(page).split("\n\n") == ["Title", *long, *short, *items]


def test_page_text_keeps_sentences_with_links_and_the_title():
    # a made-up page
    links = "<ul><li><a href=x>Other news of today</a><li><a href=y>Still more news</a></ul>"
    page = f"""<div class="site-header">Site</div><article><div class="entry-header"><h1>Title</h1></div><p>{'Some words ' * 30}end.</p>
        <p>See <a href=x>the full report of the committee</a>.</p><p><a href=y>Its first part</a> and <a href=z>its second part</a></p>
        <div><p>By <a href=x>the whole committee</a> and <a href=y>its many friends</a></p>{links}</div>{links}<p><a href=x>Home</a> | <a href=y>News</a></p></article>"""
    assert main_text(page).split("\n\n") == ["Title", "Some words " * 30 + "end.", "See the full report of the committee.",
                                            "Its first part and its second part", "By the whole committee and its many friends"]


@pytest.fixture
def many_partitions(spark):
    """Sorted tables stay in several partitions, whose bounds come from a few sampled rows."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.execution.rangeExchange.sampleSizePerPartition": "5"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.mark.parametrize("stage", [without_common_lines, without_near_copies, mixed_sources])
def test_stages_keep_documents_whole_with_odd_ids(spark, many_partitions, stage):
    # made-up documents: one id is missing, one is repeated, and every language names its text
    ids = [None, 7, *range(7, 2000)]
    rows = [(i, " ".join(f"w{n}x{k}" for k in range(6)), f"w{n}x0", "s", 0) for n, i in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(8)
    kept = stage(spark, docs, "").collect()
    assert {(r["doc_id"], r["lang"]) for r in kept} == {(r[0], r[2]) for r in rows}
    assert all(r["text"].startswith(r["lang"] + " ") for r in kept)
