"""Language identification with a bit-sliced Bloom filter of letter sequences.

Each slot of the filter is a bitmask with one bit for each language. A sequence
of bytes selects a few slots, and the bits set in all of them name every
language that has the sequence. A text's language is the one that has most of
its sequences, after taking away the matches that chance alone would give a
language whose bits fill that much of the filter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.batches import map_texts

UNDETERMINED = "und"
#: Bytes in a sequence, and multipliers that select its slots.
LENGTH = 5
HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: ASCII letters and all bytes of other scripts stay; anything else ends a word.
LETTERS = bytes(b if chr(b).isalpha() and b < 128 or b >= 128 else 32 for b in range(256))
SPACES = np.uint64(int.from_bytes(b" " * LENGTH, "little"))


def sequences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All byte sequences of lower-cased texts as numbers, and where each text's begin; every text has one at least."""
    cleaned = [(t or "").lower().encode("utf-8", "replace").translate(LETTERS) + b" " * LENGTH for t in texts]
    starts = np.cumsum([0, *map(len, cleaned[:-1])])
    data = np.frombuffer(b"".join(cleaned) + b" " * LENGTH, np.uint8)
    grams = np.zeros(len(data) - LENGTH, np.uint64)
    for k in range(LENGTH):
        grams |= data[k : k + len(grams)].astype(np.uint64) << np.uint64(8 * k)
    return grams, starts


def slots(grams: np.ndarray, bits: int) -> list[np.ndarray]:
    """The filter slots of each sequence."""
    return [(grams * np.uint64(h)) >> np.uint64(64 - bits) for h in HASHES]


@dataclass
class LanguageFilter:
    """``masks`` has a row of slots for each group of 8 languages; ``by_chance`` is each one's false positive rate."""

    languages: list[str]
    masks: np.ndarray
    by_chance: np.ndarray

    @classmethod
    def build(cls, found: dict[str, np.ndarray], bits: int) -> LanguageFilter:
        """From the sequences of each language."""
        languages = sorted(found)
        masks = np.zeros((-(-len(languages) // 8), 1 << bits), np.uint8)
        by_chance = np.zeros(len(languages))
        for k, language in enumerate(languages):
            for chosen in slots(found[language], bits):
                masks[k // 8, chosen] |= np.uint8(1 << k % 8)
            by_chance[k] = np.mean(masks[k // 8] >> np.uint8(k % 8) & np.uint8(1)) ** len(HASHES)
        return cls(languages, masks, by_chance)

    def shares(self, texts: list[str | None]) -> np.ndarray:
        """Estimated share of each text's sequences that each language has; a row for each text."""
        grams, starts = sequences(texts)
        chosen = slots(grams, int(self.masks.shape[1]).bit_length() - 1)
        worded = grams != SPACES
        total = np.add.reduceat(worded, starts, dtype=np.int64)
        hits = np.zeros((len(texts), len(self.languages)))
        for group, row in enumerate(self.masks):
            mask = row[chosen[0]]
            for more in chosen[1:]:
                mask &= row[more]
            mask *= worded
            for k in range(8 * group, min(8 * group + 8, len(self.languages))):
                bit = mask >> np.uint8(k % 8) & np.uint8(1)
                hits[:, k] = np.add.reduceat(bit, starts, dtype=np.int64)
        rate = hits / np.maximum(total, 1)[:, None]
        return np.clip((rate - self.by_chance) / np.maximum(1 - self.by_chance, 1e-9), 0, 1)


def learn_languages(
    labelled: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    most_texts: int = 4_000,
    least_share: float = 0.004,
    bits: int = 20,
    id_column: str = "doc_id",
) -> LanguageFilter:
    """Learn a filter from texts whose language is known.

    About ``most_texts`` texts of each language are used, chosen by a hash of
    their ids; a language with fewer gives all of them. A sequence belongs to a
    language if ``least_share`` of its texts have it, and two texts at least, so
    the sets stay bounded however much text there is. Rows with a null text or
    language teach nothing.
    """
    known = labelled.where(F.col(text_column).isNotNull() & F.col(language_column).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(language_column).count().collect()}
    if not counts:
        return LanguageFilter.build({}, bits)
    rates = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, min(1.0, most_texts / n))))
    drawn = F.pmod(F.xxhash64(F.col(id_column), F.lit("language")), F.lit(1_000_000)) / 1e6
    sample = known.where(drawn < rates[F.col(language_column)])

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        grams, starts = sequences(batch.column("text").to_pylist())
        names = np.array(batch.column("language").to_pylist(), object)
        each = np.split(grams, starts[1:])
        rows = []
        for name in sorted(set(names)):
            own = [np.unique(each[k]) for k in np.flatnonzero(names == name)]
            values, texts = np.unique(np.concatenate(own), return_counts=True)
            values, texts = values[values != SPACES], texts[values != SPACES]
            rows.append((np.full(len(values), name, object), values.astype(np.int64), texts))
        columns = [np.concatenate(c) for c in zip(*rows)]
        arrays = [pa.array(columns[0], pa.string()), pa.array(columns[1]), pa.array(columns[2], pa.int64())]
        return pa.RecordBatch.from_arrays(arrays, ["language", "gram", "texts"])

    columns = {"text": text_column, "language": language_column}
    counted = map_texts(sample, columns, "text", count, "language string, gram long, texts long")
    least = F.create_map(
        *(F.lit(x) for name, n in counts.items() for x in (name, max(2.0, least_share * min(n, most_texts))))
    )
    frequent = counted.groupBy("language", "gram").agg(F.sum("texts").alias("texts"))
    rows = frequent.where(F.col("texts") >= least[F.col("language")]).select("language", "gram").toPandas()
    found = {name: np.zeros(0, np.uint64) for name in counts}
    found |= {name: part.to_numpy().astype(np.uint64) for name, part in rows.groupby("language")["gram"]}
    return LanguageFilter.build(found, bits)


def identify_languages(
    docs: DataFrame, known: LanguageFilter, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Rows (id, lang_pred, score), one for each row of ``docs``, from the whole text alone.

    ``lang_pred`` is a learned language, the first by name of equals; ``und``
    if the text is null or has no letter, or if no language was learned.
    ``score`` is the language's share of all languages' matches, 0 to 1.
    """
    filter_ = docs.sparkSession.sparkContext.broadcast(known)

    def identify(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").to_pylist()
        learned = filter_.value
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        if learned.languages:
            shares = learned.shares(texts)
            best, total = shares.argmax(axis=1), shares.sum(axis=1)
            for k, text in enumerate(texts):
                if text and any(map(str.isalpha, text)):
                    names[k] = learned.languages[best[k]]
                    scores[k] = float(shares[k, best[k]] / total[k]) if total[k] else 0.0
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
            [id_column, "lang_pred", "score"],
        )

    kind = docs.schema[id_column].dataType.simpleString()
    columns = {"id": id_column, "text": text_column}
    return map_texts(docs, columns, "text", identify, f"`{id_column}` {kind}, lang_pred string, score double")
