"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds the polynomial hash of each of its beginnings. Two
entries give the hash of any span, so spans compare in constant time and the
longest common extension of two places is found by binary search. A
fingerprint is the smallest span hashes among all spans of a fixed width,
which lets two fingerprints estimate how much text their documents share.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: All hashes are taken modulo this prime, 2^31 - 1.
PRIME = np.uint64(2**31 - 1)
BITS = np.uint64(31)
#: Two bases, so that equal span hashes mean equal spans but for one case in 2^62.
BASES = (911_382_323, 972_663_749)
#: Code points in a span, and spans kept in a fingerprint.
WIDTH = 24
KEPT = 64

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def reduce(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, for values below 2^63."""
    x = (x & PRIME) + (x >> BITS)
    x = (x & PRIME) + (x >> BITS)
    return np.where(x >= PRIME, x - PRIME, x)


def powers(base: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a base and of its inverse, ``length`` of each at least."""
    known = _powers.get(base)
    if known is None or len(known[0]) < length:
        tables = []
        for b in (base, pow(base, -1, int(PRIME))):
            table = np.ones(1, np.uint64)
            while len(table) < length:
                table = np.concatenate([table, reduce(table * np.uint64(pow(b, len(table), int(PRIME))))])
            tables.append(table)
        known = _powers[base] = (tables[0], tables[1])
    return known


class PrefixHashes:
    """Prefix arrays of one text; about 40 bytes for each code point while in use."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.length = len(codes)
        self.prefixes = []
        for base in BASES:
            summed = np.cumsum(reduce(codes * powers(base, len(codes))[0][: len(codes)]), dtype=np.uint64)
            self.prefixes.append(np.concatenate([np.zeros(1, np.uint64), reduce(summed)]))

    def span(self, begin: int, end: int) -> tuple[int, int]:
        """Hash of the span from ``begin`` to before ``end``; the same wherever the span lies."""
        found = []
        for base, prefix in zip(BASES, self.prefixes):
            inverse = int(powers(base, begin + 1)[1][begin])
            found.append((int(prefix[end]) - int(prefix[begin])) * inverse % int(PRIME))
        return found[0], found[1]

    def common_extension(self, begin: int, other: PrefixHashes, other_begin: int) -> int:
        """How many code points from ``begin`` on equal those of ``other`` from ``other_begin`` on."""
        low, high = 0, min(self.length - begin, other.length - other_begin)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(begin, begin + middle) == other.span(other_begin, other_begin + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def smallest_spans(self) -> np.ndarray:
        """The ``KEPT`` smallest different hashes of spans of ``WIDTH`` code points, or of the whole shorter text."""
        if self.length == 0:
            return np.zeros(0, np.uint32)
        width = min(WIDTH, self.length)
        prefix, last = self.prefixes[0], self.length - width + 1
        spans = reduce(prefix[width:] + PRIME - prefix[:last])
        spans = reduce(spans * powers(BASES[0], last)[1][:last])
        # scattered, so that which spans are smallest has nothing to do with their text
        spans = ((spans * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)
        limit = 4 * KEPT * 2**32 // last
        while limit < 2**32:
            few = np.unique(spans[spans < limit])
            if len(few) >= KEPT:
                return few[:KEPT]
            limit *= 8
        return np.unique(spans)[:KEPT]


def as_text(spans: np.ndarray) -> str:
    """A fingerprint as text."""
    return base64.b64encode(spans.astype("<u4").tobytes()).decode()


def likeness(one: str, other: str) -> float:
    """Estimated share of text that two fingerprinted documents have in common, 0 to 1."""
    a, b = (np.frombuffer(base64.b64decode(x), "<u4") for x in (one, other))
    return shared(a, b)


def shared(a: np.ndarray, b: np.ndarray) -> float:
    if len(a) == 0 or len(b) == 0:
        return float(len(a) == len(b))
    union = np.union1d(a, b)[:KEPT]
    both = np.isin(union, a, assume_unique=True) & np.isin(union, b, assume_unique=True)
    resemblance = both.sum() / len(union)
    return float(2 * resemblance / (1 + resemblance))


OUTPUT = (
    "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, "
    "near_next double, common_edited long, common_next long"
)


def fingerprint_with_successors(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", partitions: int | None = None
) -> DataFrame:
    """Fingerprints of each document, of an edited text, and how both and the next document compare.

    The edited text replaces the last quarter of the code points by the first
    as many of the next document in the order of integer ids; the first
    document follows the last. ``common_edited`` and ``common_next`` are the
    code points that the text shares with either from its start on.

    Documents are dealt into ranges of ids, each with the document that begins
    the next range, so every text is shuffled once and no range is gathered on
    one machine beyond its share. A null text counts as empty. Rows without an
    id have no next document: an empty text takes its place. Rows that share an
    id follow one another in the order of their texts.
    """
    count = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / count for k in range(count)]
    cuts = docs.agg(F.min(id_column), F.percentile_approx(id_column, shares, 20 * count)).first()
    bounds = np.unique([cuts[0], *cuts[1]]) if cuts[0] is not None else np.zeros(0, np.int64)
    ranges = max(1, len(bounds))

    @F.pandas_udf("array<int>")
    def places(ids):
        """The range of each id, and for the id that begins a range also the range before it."""
        import pandas as pd

        at = np.searchsorted(bounds, ids.fillna(0).astype("int64"), "right") - 1
        found = [
            [k % ranges] if pd.isna(i) else [k, (k - 1) % ranges] if bounds[k] == i else [k]
            for k, i in zip(at.tolist(), ids)
        ]
        return pd.Series(found)

    dealt = (
        docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
        .select("id", "text", F.posexplode(places("id")).alias("ahead", "range"))
        .repartitionById(ranges, "range")
        .sortWithinPartitions("ahead", "id", "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        before, over = None, False  # the last document, which waits for its successor
        for batch in batches:
            if over:
                continue
            for i, text, ahead in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "ahead"))):
                now = (i, text, (hashes := PrefixHashes(text)), hashes.smallest_spans())
                if i is None:
                    rows.append(compared(now, ("", "", PrefixHashes(""), np.zeros(0, np.uint32))))
                    continue
                if before:
                    rows.append(compared(before, now))
                before = now
                if ahead:  # the next range's first document; others with its id come later in that range
                    over = True
                    break
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)
                rows = []

    names = [id_column, *(part.split()[0] for part in OUTPUT.split(", "))]
    kinds = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
    schema = pa.schema([(id_column, pa.int64()), *((n, kinds[k]) for n, k in map(str.split, OUTPUT.split(", ")))])
    return dealt.select("id", "text", "ahead").mapInArrow(run, f"`{id_column}` long, {OUTPUT}")


def compared(document: tuple, following: tuple) -> tuple:
    """One result row: a document and its edited text against each other and the next document."""
    i, text, hashes, spans = document
    _, next_text, next_hashes, next_spans = following
    replaced = len(text) // 4
    edited = text[: len(text) - replaced] + next_text[:replaced]
    edited_hashes = PrefixHashes(edited)
    edited_spans = edited_hashes.smallest_spans()
    return (
        i,
        len(text),
        hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
        as_text(spans),
        as_text(edited_spans),
        shared(spans, edited_spans),
        shared(spans, next_spans),
        hashes.common_extension(0, edited_hashes, 0),
        hashes.common_extension(0, next_hashes, 0),
    )
