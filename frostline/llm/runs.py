"""Periodic runs: stretches of words that repeat with a fixed period.

A run is a maximal stretch in which words one period apart are equal and which
is at least two periods long. Each run contains a Lyndon word, smaller than all
its own endings, that starts where the run repeats and is one period long,
either in the order of the words or in the reverse order. So the longest Lyndon
word at every place, under both orders, names all candidates, and common
extensions to both sides turn them into runs.

The longest Lyndon words come from the first phase of suffix sorting by
grouping. Places are grouped by their first word; then groups are taken from
the last to the first, and each extends the groups of those places whose next
smaller neighbour it holds. At the end, a group's common beginning is the
longest Lyndon word at each of its places.

Grouping needs a few microseconds a word, so it only sees passages that can
hold a run. A run of the shortest reported length repeats some words in a row,
so it lies within words covered by such repeats, which hashes find at once.
"""

from __future__ import annotations

import hashlib
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from frostline.llm.batches import map_texts
from frostline.llm.fingerprints import BASES, PRIME, powers, reduce

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: An odd number that scatters hashes.
SCATTER = np.uint64(0x9E3779B97F4A7C15)


def number_words(words: list[str]) -> np.ndarray:
    """Equal words as equal numbers, by first occurrence."""
    numbers: dict[str, int] = {}
    return np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))


def repeating_passages(numbers: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Passages (begin, end) that repeats of ``width`` words in a row cover without a break.

    Repeats are told by hashes; two that agree by chance only make a passage longer.
    """
    count = len(numbers) - width + 1
    if count < 2:
        return []
    rows = np.zeros(count, np.uint64)
    for k in range(width):
        rows = (rows ^ numbers[k : k + count].astype(np.uint64)) * SCATTER
        rows ^= rows >> np.uint64(29)
    order = np.argsort(rows, kind="stable")
    same = rows[order][1:] == rows[order][:-1]
    repeated = np.zeros(count, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    steps = np.zeros(len(numbers) + 1, np.int64)
    at = np.flatnonzero(repeated)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + width, -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(steps)[:-1] > 0, [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def lyndon_lengths(letters: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at every place, by grouping suffixes.

    A group is a range of ``order`` that starts at ``first``; ``group`` holds the
    start of the group of each place, so groups compare as their beginnings do.
    """
    size = len(letters)
    by_letter = np.argsort(letters, kind="stable")
    ordered = letters[by_letter]
    begins = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if size else np.zeros(0, np.int64)
    members = np.diff(np.append(begins, size))
    starts = np.empty(size, np.int64)
    starts[by_letter] = np.repeat(begins, members)
    order, group, slot = (array("q", x.astype(np.int64).tobytes()) for x in (by_letter, starts, np.argsort(by_letter)))
    length, held = array("q", bytes(8 * size)), array("q", bytes(8 * size))  # common beginning and places, at a group's start
    for begin, count in zip(begins.tolist(), members.tolist()):
        length[begin], held[begin] = 1, count
    smaller = array("q", bytes(8 * size))  # the nearest place to the left in a lower group, once the place's group was taken
    last = size
    while last:
        own = group[order[last - 1]]
        places = order[own:last]
        for place in sorted(places):
            left = place - 1
            while left >= 0 and group[left] >= own:
                left = smaller[left]
            smaller[place] = left
        # how many places of this group follow each one that it extends
        follow: dict[int, int] = {}
        for place in places:
            left = smaller[place]
            if left >= 0:
                follow[left] = follow.get(left, 0) + 1
        by_times: dict[int, dict[int, list[int]]] = {}
        for left, times in follow.items():
            by_times.setdefault(times, {}).setdefault(group[left], []).append(left)
        added = length[own]
        for times in sorted(by_times, reverse=True):
            for old, moved in by_times[times].items():
                # they leave the end of their group and become the group right after it
                end = old + held[old]
                new = end - len(moved)
                if new == old:
                    length[old] += times * added
                    continue
                for k, place in enumerate(moved, new):
                    here, other = slot[place], order[k]
                    order[here], order[k] = other, place
                    slot[other], slot[place] = here, k
                for place in moved:
                    group[place] = new
                held[old] -= len(moved)
                held[new], length[new] = len(moved), length[old] + times * added
        last = own
    return np.frombuffer(length, np.int64)[np.frombuffer(group, np.int64)]


class Extensions:
    """Common extensions of many pairs of places at once, by prefix hashes and binary search."""

    def __init__(self, letters: np.ndarray):
        self.size = len(letters)
        codes = reduce(letters.astype(np.uint64) + np.uint64(1))
        self.prefixes = []
        for base in BASES:
            raised = powers(base, self.size + 1)[0]
            sums = np.cumsum(reduce(codes * raised[: self.size]), dtype=np.uint64)
            self.prefixes.append((np.concatenate([np.zeros(1, np.uint64), reduce(sums)]), raised))

    def equal(self, left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether spans of a length are equal; ``left`` places lie before ``right`` ones."""
        same = np.ones(len(left), bool)
        for prefix, raised in self.prefixes:
            one = reduce(prefix[left + length] + PRIME - prefix[left])
            other = reduce(prefix[right + length] + PRIME - prefix[right])
            same &= reduce(one * raised[right - left]) == other
        return same

    def search(self, low: np.ndarray, high: np.ndarray, holds) -> np.ndarray:
        """The greatest length from ``low`` to ``high`` for which ``holds`` is true."""
        while (low < high).any():
            middle = (low + high + 1) // 2
            good = holds(middle)
            low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
        return low

    def after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many letters from both places on are equal."""
        return self.search(np.zeros_like(left), self.size - right, lambda n: self.equal(left, right, n))

    def before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many letters before both places are equal."""
        return self.search(np.zeros_like(left), left.copy(), lambda n: self.equal(left - n, right - n, n))


def passage_runs(letters: np.ndarray) -> np.ndarray:
    """All runs of a passage as rows (start, length, period), in that order."""
    letters = np.unique(letters, return_inverse=True)[1]
    places = np.arange(len(letters))
    root = np.unique(
        np.concatenate([np.stack([places, lyndon_lengths(x)]) for x in (letters, letters.max(initial=0) - letters)], axis=1),
        axis=1,
    )
    begin, period = root[:, root.sum(axis=0) < len(letters)]
    extensions = Extensions(letters)
    # places one period apart: every run has a root after which at least one more letter repeats, or one before
    earlier = extensions.before(begin, begin + period)
    later = extensions.after(begin, begin + period)
    whole = earlier + later >= period
    start, length = (begin - earlier)[whole], (earlier + later + period)[whole]
    return np.unique(np.stack([start, length, period[whole]], axis=1), axis=0)


def find_runs(numbers: np.ndarray, least: int = 12) -> np.ndarray:
    """Runs of ``least`` words and two periods or more, as rows (start, length, period) in that order."""
    found = [np.zeros((0, 3), np.int64)]
    for begin, end in repeating_passages(numbers, (least + 1) // 2):
        if end - begin >= least:
            runs = passage_runs(numbers[begin:end])
            found.append(runs[runs[:, 1] >= least] + (begin, 0, 0))
    return np.concatenate(found)


def repeats(runs: np.ndarray, words: int) -> np.ndarray:
    """Which words a run repeats: those after the first period of any run."""
    steps = np.zeros(words + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(steps)[:-1] > 0


SCHEMA = "n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed string"


def collapse_runs(
    docs: DataFrame, least: int = 12, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Rows (id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed), one for each row of ``docs``.

    Words are what ASCII white space separates, numbered from 0. ``start``,
    ``length`` and ``period`` belong to the longest run, the first and then the
    shortest period of equal ones, and are null if there is none;
    ``exponent_milli`` is how many thousandths of a period it lasts.
    ``runs_sha256`` is a digest of all runs, one line each. ``collapsed`` has the
    words that no run repeats. Null and empty texts have no words; null and
    repeated ids are kept as they are.
    """

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for key, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
            words = WORD.findall(text or "")
            runs = find_runs(number_words(words), least)
            start = length = period = exponent = None
            if len(runs):
                start, length, period = min(runs.tolist(), key=lambda r: (-r[1], r[0], r[2]))
                exponent = 1000 * length // period
                words = [w for w, repeated in zip(words, repeats(runs, len(words)).tolist()) if not repeated]
            listed = runs[np.lexsort((runs[:, 1], runs[:, 2], runs[:, 0]))].tolist()
            digest = hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in listed).encode()).hexdigest()
            rows.append((key, len(runs), start, length, period, exponent, digest, " ".join(words)))
        columns = list(zip(*rows)) if rows else [()] * len(names)
        types = [batch.schema.field("id").type, *[pa.int64()] * 5, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = [id_column, *(part.split()[0] for part in SCHEMA.split(", "))]
    kind = docs.schema[id_column].dataType.simpleString()
    return map_texts(docs, {"id": id_column, "text": text_column}, "text", each, f"`{id_column}` {kind}, {SCHEMA}")
