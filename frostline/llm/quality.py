"""Text quality by an additive model of binned features and pairs of features.

The model is a sum of lookup tables: one for each feature, and one for each
chosen pair of features. Training goes round the features again and again and
each time fits a shallow tree on that feature's bins to what is still wrong,
adding a little of it to the feature's table; pairs are then fitted likewise to
what single features can't explain. Scoring looks up bins and adds.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.batches import map_texts

#: Kinds of bytes that features count.
KINDS = ("lower", "upper", "digit", "space", "line", "sentence", "sign", "other")
_kind_of = np.array(
    [
        KINDS.index(
            "other" if b > 127
            else "line" if b == 10
            else "space" if b in b" \t\r\x0b\x0c"
            else "sentence" if b in b".,;:'\"?-()"
            else "lower" if chr(b).islower()
            else "upper" if chr(b).isupper()
            else "digit" if chr(b).isdigit()
            else "sign"
        )
        for b in range(256)
    ],
    np.uint8,
).tobytes()

FEATURES = (
    "log_bytes",
    "letters",
    "capitals",
    "digits",
    "spaces",
    "sentence_marks",
    "signs",
    "word_length",
    "different_words",
    "words_a_line",
    "different_lines",
)


def text_features(text: str | None) -> list[float]:
    """The ``FEATURES`` of a whole text; shares are of its bytes, words or lines. All 0 for an empty text."""
    if not text:
        return [0.0] * len(FEATURES)
    data = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data.translate(_kind_of), np.uint8), minlength=len(KINDS)).tolist()
    lower, upper, digit, space, line, sentence, sign, other = counts
    words, lines, size = text.split(), text.split("\n"), len(data)
    letters = lower + upper + other
    return [
        float(np.log(size)),
        letters / size,
        upper / max(1, letters),
        digit / size,
        (space + line) / size,
        sentence / size,
        sign / size,
        size / max(1, len(words)),
        len(set(words)) / max(1, len(words)),
        len(words) / len(lines),
        len(set(lines)) / len(lines),
    ]


def split_bins(gain: np.ndarray, weight: np.ndarray, leaves: int) -> list[tuple[int, int]]:
    """Cut a row of bins into at most ``leaves`` runs, each time where squared sums gain most."""
    runs = [(0, len(gain))]
    sums, weights = np.concatenate([[0], np.cumsum(gain)]), np.concatenate([[0], np.cumsum(weight)])

    def value(a, b):
        return (sums[b] - sums[a]) ** 2 / (weights[b] - weights[a] + 1.0)

    while len(runs) < leaves:
        best = (1e-6, None, None)
        for a, b in runs:
            if b - a > 1:
                cuts = np.arange(a + 1, b)
                gains = value(a, cuts) + value(cuts, b) - value(a, b)
                k = int(gains.argmax())
                if gains[k] > best[0]:
                    best = (gains[k], (a, b), int(cuts[k]))
        if best[1] is None:
            break
        (a, b), cut = best[1:]
        runs.remove((a, b))
        runs += [(a, cut), (cut, b)]
    return runs


@dataclass
class AdditiveModel:
    """Bin edges of each feature and the tables to add; see :meth:`fit`."""

    base: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 150, rate: float = 0.15, pairs: int = 6
    ) -> AdditiveModel:
        """Fit to feature rows and labels 0 or 1. With no rows, or one label only, the score is the same for all texts."""
        share = (y.sum() + 0.5) / (len(y) + 1)
        model = cls(float(np.log(share / (1 - share))))
        if len(np.unique(y)) < 2:
            return model
        for column in x.T:
            model.edges.append(np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])))
            model.coarse.append(np.unique(np.quantile(column, np.linspace(0, 1, 9)[1:-1])))
        at = [np.searchsorted(e, c, "right") for e, c in zip(model.edges, x.T)]
        model.tables = [np.zeros(len(e) + 1) for e in model.edges]
        score = np.full(len(y), model.base)
        for _ in range(rounds):
            for table, place in zip(model.tables, at):
                p = 1 / (1 + np.exp(-score))
                slope = np.bincount(place, y - p, len(table))
                weight = np.bincount(place, p * (1 - p), len(table))
                change = np.zeros(len(table))
                for a, b in split_bins(slope, weight, 4):
                    change[a:b] = rate * slope[a:b].sum() / (weight[a:b].sum() + 1.0)
                table += change
                score += change[place]

        rough = [np.searchsorted(e, c, "right") for e, c in zip(model.coarse, x.T)]

        def sums(i: int, j: int, score: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            shape = len(model.coarse[i]) + 1, len(model.coarse[j]) + 1
            place, p = rough[i] * shape[1] + rough[j], 1 / (1 + np.exp(-score))
            slope, weight = (np.bincount(place, v, shape[0] * shape[1]).reshape(shape) for v in (y - p, p * (1 - p)))
            return place, slope, weight

        def gain(pair: tuple[int, int]) -> float:
            _, slope, weight = sums(*pair, score)
            return float((slope**2 / (weight + 1.0)).sum())

        for pair in sorted(itertools.combinations(range(x.shape[1]), 2), key=gain, reverse=True)[:pairs]:
            model.pairs[pair] = np.zeros((len(model.coarse[pair[0]]) + 1, len(model.coarse[pair[1]]) + 1))
        for _ in range(rounds // 3):
            for (i, j), table in model.pairs.items():
                place, slope, weight = sums(i, j, score)
                change = np.zeros(table.shape)
                # one cut of the first feature, then one of the second in either half
                for a, b in split_bins(slope.sum(axis=1), weight.sum(axis=1), 2):
                    for c, d in split_bins(slope[a:b].sum(axis=0), weight[a:b].sum(axis=0), 2):
                        change[a:b, c:d] = rate * slope[a:b, c:d].sum() / (weight[a:b, c:d].sum() + 1.0)
                table += change
                score += change.ravel()[place]
        return model

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.base)
        for edges, table, column in zip(self.edges, self.tables, x.T):
            total += table[np.searchsorted(edges, column, "right")]
        rough = [np.searchsorted(e, c, "right") for e, c in zip(self.coarse, x.T)]
        for (i, j), table in self.pairs.items():
            total += table[rough[i], rough[j]]
        return 1 / (1 + np.exp(-total))


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    most_rows: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> AdditiveModel:
    """Learn from about ``most_rows`` labelled documents, chosen by a hash of their ids; fewer are all used.

    Only features of the chosen documents are joined with labels, never texts.
    Rows with a null id or label teach nothing.
    """
    known = labels.select(F.col(id_column).alias("label_id"), F.col(label_column).alias("label")).dropna()
    rate = min(1.0, most_rows / max(1, known.count()))

    def drawn(column):
        return F.pmod(F.xxhash64(column, F.lit("quality")), F.lit(1_000_000)) / 1e6 < rate

    features = describe(docs.where(drawn(F.col(id_column).cast("long"))), id_column, text_column)
    rows = features.join(known.where(drawn(F.col("label_id").cast("long"))), F.col("id") == F.col("label_id"))
    rows = rows.select("id", "features", "label").toPandas().sort_values("id")
    x = np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES))
    return AdditiveModel.fit(x, rows["label"].to_numpy(float))


def describe(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (id, features) of whole texts."""

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = pa.array(map(text_features, batch.column("text").to_pylist()), pa.list_(pa.float64()))
        return pa.RecordBatch.from_arrays([batch.column("id"), values], ["id", "features"])

    kind = docs.schema[id_column].dataType.simpleString()
    return map_texts(
        docs, {"id": id_column, "text": text_column}, "text", each, f"id {kind}, features array<double>"
    )


def score_quality(
    docs: DataFrame,
    model: AdditiveModel,
    threshold: float = 0.7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Rows (id, score, predicted), one for each row of ``docs``; ``predicted`` is 1 from ``threshold`` on.

    Null and empty texts get the score of an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = np.array([text_features(t) for t in batch.column("text").to_pylist()])
        score = shared.value.score(x)
        columns = [batch.column("id"), pa.array(score), pa.array((score >= threshold).astype(np.int32))]
        return pa.RecordBatch.from_arrays(columns, [id_column, "score", "predicted"])

    kind = docs.schema[id_column].dataType.simpleString()
    columns = {"id": id_column, "text": text_column}
    return map_texts(docs, columns, "text", each, f"`{id_column}` {kind}, score double, predicted int")


def keep_good(docs: DataFrame, model: AdditiveModel, threshold: float = 0.7, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose score is ``threshold`` or more, as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = np.array([text_features(t) for t in batch.column(text_column).to_pylist()])
        return batch.filter(pa.array(shared.value.score(x) >= threshold))

    return map_texts(docs, {c: c for c in docs.columns}, text_column, each, docs.schema)
