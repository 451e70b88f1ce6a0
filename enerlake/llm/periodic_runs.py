"""Find stretches of text that repeat themselves, such as looping phrases, and collapse them to one copy.

A run is a stretch of words with period q (words q apart are equal) that spans the period at least twice and can't be
extended. Each run holds a Lyndon word of length q that is the longest one at its place, in one of the two orders of the
alphabet (the plain one or its reverse). So the Lyndon arrays of both orders name at most two candidates for each word;
each is extended in both directions by longest common extensions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enerlake.llm.corpus import numbered
from enerlake.llm.word_hashes import mixed

#: Texts are searched together up to this many bytes; a longer text is searched alone.
CHUNK_BYTES = 1 << 20
RUNS_SCHEMA = ("row_no long, doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
               "runs_sha256 string, collapsed_sha256 string, collapsed string")


def lyndon_array(letters: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place, by the first phase of Baier's suffix sorting.

    Suffixes are grouped by a common prefix, at first one letter. Groups are taken from the greatest down. When a group
    is taken, all greater suffixes are gone from the list of places, so the next place left is the next smaller suffix:
    the group's prefix is a Lyndon word that ends there. The place before a stretch of k members has its own prefix
    extended by k times theirs; it moves up within its group, the larger k the higher. Every place is taken once.
    """
    n = len(letters)
    order = np.argsort(letters, kind="stable")
    first = np.flatnonzero(np.diff(letters[order], prepend=letters[order[:1]] - 1)) if n else order
    group_of = np.empty(n, np.int64)
    group_of[order] = np.repeat(np.arange(len(first)), np.diff(first, append=n))
    sizes = np.diff(first, append=n).tolist()
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    suffixes, place, group_of, starts = order.tolist(), place.tolist(), group_of.tolist(), first.tolist()
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    length = [0] * n
    end = n
    while end:
        group = group_of[suffixes[end - 1]]
        members = suffixes[starts[group]:end]
        end = starts[group]
        extended: dict[int, list[int]] = {}
        for i in members:
            length[i] = after[i] - i
        for i in members:
            if (left := before[i]) >= 0 and group_of[left] == group:
                continue  # not the first of its stretch
            k, right = 1, after[i]
            while right < n and group_of[right] == group:
                k, right = k + 1, after[right]
            if left >= 0:
                after[left] = right
                extended.setdefault(k, []).append(left)
            if right < n:
                before[right] = left
        for k in sorted(extended, reverse=True):
            moved: dict[int, int] = {}  # old groups and the new ones at their upper ends
            for i in extended[k]:
                old = group_of[i]
                new = moved.get(old)
                if new is None:
                    new = moved[old] = len(starts)
                    starts.append(starts[old] + sizes[old])
                    sizes.append(0)
                top = starts[new] = starts[new] - 1
                at, other = place[i], suffixes[top]
                suffixes[at], suffixes[top], place[other], place[i] = other, i, at, top
                sizes[old] -= 1
                sizes[new] += 1
                group_of[i] = new
    return np.array(length, np.int64)


class Extensions:
    """Longest common extensions from any two places, without trusting a hash: every block of 2**k letters has a name.

    Takes 4 bytes for each letter and power of two up to the length of ``letters``.
    """

    def __init__(self, letters: np.ndarray):
        self.names = [np.unique(letters, return_inverse=True)[1].astype(np.int32)]
        width = 1
        while 2 * width <= len(letters):
            last = self.names[-1]
            pairs = last[:-width].astype(np.int64) << 32 | last[width:]
            self.names.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
            width *= 2

    def forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal letters from a and from b (a < b) on."""
        found = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            names = self.names[k]
            inside = np.flatnonzero(b + found < len(names))
            same = inside[names[(a + found)[inside]] == names[(b + found)[inside]]]
            found[same] += 1 << k
        return found

    def backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal letters before a and before b (a < b)."""
        found = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            names, at = self.names[k], a - found - (1 << k)
            inside = np.flatnonzero(at >= 0)
            same = inside[names[at[inside]] == names[(b - found - (1 << k))[inside]]]
            found[same] += 1 << k
        return found


def runs(letters: np.ndarray, min_length: int) -> np.ndarray:
    """All runs of at least ``min_length`` letters as sorted rows (start, length, period). A letter 0 ends any run.

    No two zeros are compared, as a Lyndon word that starts at another letter ends before the next zero.
    """
    extensions, found = None, []
    for ordered in (letters, np.where(letters > 0, letters.max(initial=0) + 1 - letters, 0)):
        period = lyndon_array(ordered)
        start = np.flatnonzero(letters)
        start = start[start + period[start] < len(letters)]
        period = period[start]
        # A run goes on after its Lyndon word, or the word before it is equal to the Lyndon word's last.
        near = (letters[start] == letters[start + period]) | (letters[start - 1] == letters[start + period - 1])
        start, period = start[near], period[near]
        extensions = extensions or Extensions(letters)
        left = extensions.backward(start, start + period)
        length = left + period + extensions.forward(start, start + period)
        whole = length >= np.maximum(min_length, 2 * period)
        found.append(np.stack([start - left, length, period], axis=1)[whole])
    return np.unique(np.concatenate(found), axis=0)


def repeating_stretches(words: np.ndarray, counts: np.ndarray, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """(letters, places): the words of all texts that can lie in a run, with a 0 between stretches and at both ends.

    In a run of at least ``min_length`` words and two periods, every word lies in a window of half that length that
    occurs again in the text, so only stretches of such windows are searched. Windows are compared by hash;
    an accidental match only adds words to search.
    """
    size = min_length // 2
    text = np.repeat(np.arange(len(counts)), counts)
    n = len(words) - size + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    code = mixed(text[:n].astype(np.uint64))
    for k in range(size):
        code = mixed(code + words[k:k + n].astype(np.uint64))
    starts = np.flatnonzero(text[:n] == text[size - 1:])
    order = np.argsort(code[starts])
    same = np.diff(code[starts][order]) == 0
    twice = starts[order[np.append(same, False) | np.insert(same, 0, False)]] if len(starts) else starts
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, twice, 1)
    np.add.at(change, twice + size, -1)
    places = np.flatnonzero(np.cumsum(change)[:-1])
    if not len(places):
        return places, places
    breaks = np.flatnonzero((np.diff(places) > 1) | (np.diff(text[places]) > 0)) + 1
    letters = np.unique(words[places], return_inverse=True)[1] + 1
    ends = np.concatenate([[0], breaks, [len(places)]])
    return np.insert(letters, ends, 0), np.insert(places, ends, -1)


def runs_of_texts(texts: list[str | None], min_length: int) -> Iterator[tuple[list[bytes], list[tuple[int, int, int]]]]:
    """(words, runs) of each text; places of runs are counted from the text's first word."""
    cut = [(text or "").encode("utf-8", "surrogatepass").split() for text in texts]
    counts = np.array([len(x) for x in cut], np.int64)
    ids: dict[bytes, int] = {}
    words = np.fromiter((ids.setdefault(w, len(ids)) for x in cut for w in x), np.int64, int(counts.sum()))
    letters, places = repeating_stretches(words, counts, min_length)
    found = runs(letters, min_length) if len(letters) else np.zeros((0, 3), np.int64)
    start = places[found[:, 0]]
    first = np.cumsum(counts) - counts
    text = np.searchsorted(first, start, side="right") - 1
    limits = np.searchsorted(text, np.arange(len(texts) + 1))
    rows = np.column_stack([start - first[text], found[:, 1:]])
    for i, x in enumerate(cut):
        yield x, sorted(map(tuple, rows[limits[i]:limits[i + 1]].tolist()), key=lambda r: (r[0], r[2]))


def collapsed(words: list[bytes], found: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those after the first period of any run."""
    if found:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in found:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, min_length: int = 12, with_text: bool = False) -> DataFrame:
    """Runs of at least ``min_length`` words (even) and two periods in every text.

    Returns one row per input row: the number of runs, the longest one (ties: the first, then the smallest
    period; null without runs) with its exponent in thousandths, the digest of all runs, and the digest of the text
    with every run cut to its first period; with ``with_text`` that text too. A null text is empty and has no runs.
    Rows that repeat a doc_id, or have none, count as documents of their own. Other columns are ignored.

    Each text is searched in one task, in time that grows with its length; nothing is shuffled.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(batch.column("size").to_numpy(zero_copy_only=False)) // CHUNK_BYTES
            limits = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(batch)]
            for low, high in zip(limits, limits[1:]):
                part = batch.slice(low, high - low)
                rows = []
                for words, found in runs_of_texts(part.column("text").to_pylist(), min_length):
                    longest = min(found, key=lambda r: (-r[1], r[0], r[2]), default=None)
                    text = collapsed(words, found)
                    rows.append((len(found), *(longest or (None,) * 3), longest and 1000 * longest[1] // longest[2],
                                 hashlib.sha256("".join("%d,%d,%d\n" % r for r in found).encode()).hexdigest(),
                                 hashlib.sha256(text).hexdigest(), text.decode("utf-8", "replace") if with_text else None))
                ids = [part.column("row_no").cast("int64"), part.column("doc_id").cast("int64")]
                types = [pa.int64()] * 5 + [pa.string()] * 3
                columns = [pa.array(x, t) for x, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
                names = [c.split()[0] for c in RUNS_SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays([*ids, *columns], names)

    rows = numbered(docs, "text").withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    found = rows.mapInArrow(search, RUNS_SCHEMA)
    return found if with_text else found.drop("collapsed")
