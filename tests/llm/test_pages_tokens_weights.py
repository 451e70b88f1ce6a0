"""Main text of odd pages, token ids of odd texts, and document weights against plain Python."""

from __future__ import annotations

import math
import os
import time
from collections import Counter

import pytest
from tokenizers import Tokenizer

from enerlake.llm.html_text import extracted, main_text
from enerlake.llm.packing import encoder
from enerlake.llm.quality import EVIDENCE, GRAM_BUCKETS, REPEAT_BUCKETS, resampled

TEXT = "The river rose again last night and the market moved. " * 4
P, OUT = f"<p>{TEXT}</p>", TEXT.strip()

#: Made-up pages and what of them is the article.
PAGES = {
    "head without end": (f"<html><head><title>Site</title><meta charset=utf-8><body><h1>Title</h1>{P}", f"Title\n\n{OUT}"),
    "class about a neighbour": (f"<div class='content with-sidebar'>{P}</div><div class='sidebar'><p>Beside</p></div>", OUT),
    "page inside a form": (f"<body><form><nav><a href=x>Menu</a></nav><h1>Title</h1>{P}<form class=search>Find</form></form>", f"Title\n\n{OUT}"),
    "empty drawing": (f"<article>{P}<svg/>{P}</article>", f"{OUT}\n\n{OUT}"),
    "link with a telling title": (f"<article><p>See <a title='some hidden gems' class=search href=x>these words</a>. {TEXT}</p></article>", f"See these words. {OUT}"),
    "quote in a tag": (f"<article><p don't>It's here</p>{P}</article>", f"It's here\n\n{OUT}"),
    "space of no width": (f"<p>wo​rd {TEXT}</p>", f"wo​rd {OUT}"),
    "open comment": (f"<article>{P}</article><!-- gone > gone <b", OUT),
    "hidden parts": (f"<article>{P}<p hidden>x</p><p style='display: none'>x</p><p aria-hidden=true>x</p></article>", OUT),
}


@pytest.mark.parametrize("name", PAGES)
def test_article_of_odd_pages(name):
    html, expected = PAGES[name]
    assert main_text(html) == expected


def test_time_grows_with_the_page():
    start = time.monotonic()
    for html in ("<a " * 100_000, "<a " * 100_000 + ">", "<a b='" * 50_000 + ">", "<div>" * 2000 + P):
        main_text(html)
    assert time.monotonic() - start < 20


def test_pages_with_other_columns_and_none(spark):
    rows = spark.createDataFrame([(1, None, None, "x"), (1, "u", "", "x"), (None, "u", P, "x")], "page_id long, url string, html string, text string")
    assert sorted(map(tuple, extracted(rows).collect()), key=str) == sorted([(1, None, ""), (1, "u", ""), (None, "u", OUT)], key=str)
    assert extracted(rows.limit(0)).count() == 0


def test_ids_are_those_of_the_tokenizer():
    folder = os.environ["TOKENIZER_DIR"]
    encode, whole = encoder(os.path.join(folder, "byte_bpe_50k.tiktoken")), Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ("", "a  b\n\n c", "one <|endoftext|> two", " " * 2_000_000 + "x", "été 窓 " * 50, "x" + " \n" * 60_000):
        assert list(encode(text)) == whole.encode(text, add_special_tokens=False).ids


def buckets(text: str) -> list[int]:
    """Hashed four-byte n-grams, and for each word which of it and the three after it repeat the one before."""
    data = text.encode() + b"\0\0\0"
    grams = [(int.from_bytes(data[i:i + 4], "little") * 0x9E3779B1 % 2**32) // (2**32 // GRAM_BUCKETS) for i in range(len(data) - 3)]
    words = text.lower().split()
    same = [int(i > 0 and w == words[i - 1]) for i, w in enumerate(words)] + [0] * 3
    return grams + [GRAM_BUCKETS + sum(same[i + k] << k for k in range(4)) for i in range(len(words))]


def test_weight_is_the_ratio_of_two_models(spark):
    texts = [TEXT, "Quite another text", "aaa aaa aaa aaa aaa", "", None, "x", TEXT * 40, "%% && ##"]
    target = [TEXT, "Quite good text of its kind"]

    def shares(of: list[str | None]) -> list[float]:
        n = Counter(b for t in of for b in buckets(t or ""))
        parts = [range(GRAM_BUCKETS), range(GRAM_BUCKETS, GRAM_BUCKETS + REPEAT_BUCKETS)]
        totals = [sum(n[b] for b in part) + len(part) for part in parts]
        return [math.log((n[b] + 1) / total) for part, total in zip(parts, totals) for b in part]

    good, raw = shares(target), shares(texts)
    mean = lambda t: sum(good[b] - raw[b] for b in buckets(t)) / len(buckets(t)) if t else 0.0
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["log_weight"] for r in resampled(rows, spark.createDataFrame([(t,) for t in target], "text string")).collect()}
    assert got == pytest.approx({i: EVIDENCE * mean(t) for i, t in enumerate(texts)}, abs=1e-9)
