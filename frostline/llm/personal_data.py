"""Finding personal data: fixed formats, and what looks like them to boosted trees.

Four kinds have a format that can be checked: e-mail addresses, IP addresses,
payment cards and international phone numbers. Beyond these, generators with
high recall propose spans that overlap freely: any word with digits or an at
sign, any run of digit groups, and any value of a credential. Boosted trees judge each by its format and
its surroundings, and a threshold calibrated on scores of trees that had not
seen the span picks those to report. The trees learn from the checked formats and from values
assigned to a name that stands for a credential, so they also find addresses,
numbers and secrets that no fixed format covers.

Everything runs as DataFrame functions and Spark ML; no Python runs on data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.llm.batches import store

#: Formats by kind. Each matches what the plain format would match from left to
#: right; the guards only keep a long run from being tried again at every place.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Cheap tests that every text with a valid match passes.
HINTS = {
    "email": r"@",
    "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
    "card": r"[0-9](?:[\x20-]?[0-9]){15}",
    "phone": r"\+[0-9]",
}
#: Words with a digit or at sign, and runs of digit groups; both at least six characters long.
PROPOSALS = (
    r"""(?<![^\s"'<>|,;=])(?=[^\s"'<>|,;=0-9@]*+[0-9@])[^\s"'<>|,;=]{6,}+""",
    r"[+(]?[0-9][0-9().\x20-]{4,}[0-9]",
)
#: The name of a credential and what leads to its value.
NAMED = r"(?i)(?:token|key|secret|password|passwd|pwd)\s*+[=:]\s*+[\"']?"
CREDENTIAL = NAMED + "$"
ASSIGNED = NAMED + r"""([^\s"'<>|,;=]++)"""
#: Characters of text on either side that features may look at.
AROUND = 20


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the payment card checksum."""

    def digit(k: Column) -> Column:
        value = F.substring(F.reverse(number), k, F.lit(1)).cast("int") * (2 - k % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    places = F.sequence(F.lit(1), F.length(number))
    return F.aggregate(places, F.lit(0), lambda total, k: total + digit(k)) % 10 == 0


def is_valid(kind: str, match: Column) -> Column:
    """The checks beyond a kind's format."""
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        size = F.length(digits(match))
        return F.when(size.between(16, 19), luhn(digits(match))).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits(match)).between(8, 15)
    return F.lit(True)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def located(text: Column, pattern: str, around: bool = False) -> Column:
    """Matches of a pattern from left to right with code point offsets: array of (start, end, match).

    With ``around``, also the ends of what lies ``before`` and ``after`` each
    match, as far as the match next to it. They come from the parts between
    matches, since cutting them from the text would go through all of it.

    Offsets are sums of all lengths before. They are summed up by blocks first,
    so a text with very many matches takes little more time for each.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)

    def total(lengths: Column, begin: Column, size: Column) -> Column:
        return F.aggregate(F.slice(lengths, begin + 1, size), F.lit(0), lambda a, b: a + b)

    def places(parts: Column) -> Column:
        steps = F.zip_with(
            F.slice(parts["between"], F.lit(1), F.size(parts["found"])), parts["found"], lambda gap, m: gap + F.length(m)
        )
        side = F.greatest(F.ceil(F.sqrt(F.size(parts["found"]))).cast("int"), F.lit(1))

        def with_blocks(known: Column) -> Column:
            blocks = F.transform(
                F.sequence(F.lit(0), known["side"] - 1), lambda b: total(known["steps"], b * known["side"], known["side"])
            )
            sums = bound(
                blocks,
                lambda own: F.transform(F.sequence(F.lit(0), known["side"] - 1), lambda b: total(own, F.lit(0), b)),
            )

            def place(sums: Column) -> Column:
                def one(match: Column, k: Column) -> Column:
                    block = F.floor(k / known["side"]).cast("int")
                    before = F.get(sums, block) + total(known["steps"], block * known["side"], k % known["side"])
                    start = before + F.get(parts["between"], k)
                    span = [start.alias("start"), (start + F.length(match)).alias("end"), match.alias("match")]
                    if around:
                        earlier, later = (F.coalesce(F.get(parts["found"], n), F.lit("")) for n in (k - 1, k + 1))
                        gaps = F.get(parts["between"], k), F.get(parts["between"], k + 1)
                        span.append(F.right(F.concat(earlier, gaps[0]), F.lit(AROUND)).alias("before"))
                        span.append(F.left(F.concat(gaps[1], later), F.lit(AROUND)).alias("after"))
                    return F.struct(*span)

                return F.transform(parts["found"], one)

            return bound(sums, place)

        return bound(F.struct(steps.alias("steps"), side.alias("side")), with_blocks)

    return bound(F.struct(found.alias("found"), between.alias("between")), places)


def find_formats(text: Column, kind: str) -> Column:
    """Valid spans of one kind."""
    spans = F.filter(located(text, FORMATS[kind]), lambda s: is_valid(kind, s["match"]))
    return F.when(text.rlike(HINTS[kind]), spans).otherwise(F.filter(located(F.lit(""), "x"), lambda s: F.lit(False)))


def assigned(text: Column) -> Column:
    """Values that follow the name of a credential, whatever they look like."""

    def value(span: Column) -> Column:
        match = F.regexp_extract(span["match"], ASSIGNED, 1)
        name = F.left(span["match"], F.length(span["match"]) - F.length(match))
        return F.struct(
            (span["end"] - F.length(match)).alias("start"),
            span["end"].alias("end"),
            match.alias("match"),
            F.right(F.concat(span["before"], name), F.lit(AROUND)).alias("before"),
            span["after"].alias("after"),
        )

    return F.transform(located(text, ASSIGNED, around=True), value)


def format_features(match: Column) -> dict[str, Column]:
    """What a span looks like, in numbers."""
    size = F.greatest(F.length(match), F.lit(1))

    def share(characters: str) -> Column:
        return F.length(F.regexp_replace(match, f"[^{characters}]", "")) / size

    return {
        "f_length": F.length(match).cast("double"),
        "f_digits": share("0-9"),
        "f_hex": share("0-9a-f"),
        "f_letters": share("A-Za-z"),
        "f_dots": share("."),
        "f_breaks": share(r"\x20()-"),
        "f_groups": F.size(F.split(match, "[^0-9]+")).cast("double"),
        "f_at": match.contains("@").cast("double"),
        "f_plus": match.startswith("+").cast("double"),
        "f_turns": F.length(F.regexp_replace(match, "[0-9]+|[^0-9]+", "x")) / size,
    }


def proposals(text: Column) -> Column:
    """Spans that may be personal data, with their format features, a hash and the text around them.

    ``generator`` tells who proposed a span; spans of one generator never overlap.
    """
    generators = [located(text, p, around=True) for p in PROPOSALS] + [assigned(text)]
    spans = F.concat(
        *(
            F.transform(found, lambda s, k=k: F.struct(s["start"], s["end"], s["match"], s["before"], s["after"], F.lit(k).alias("generator")))
            for k, found in enumerate(generators)
        )
    )

    def described(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            span["generator"].alias("generator"),
            F.xxhash64(span["match"]).alias("match_hash"),
            span["before"].alias("before"),
            span["after"].alias("after"),
            *(value.alias(name) for name, value in format_features(span["match"]).items()),
        )

    return F.transform(spans, described)


def with_features(spans: DataFrame) -> DataFrame:
    """Format and context features of proposed spans, as one vector."""
    formats = list(format_features(F.lit("")))
    values = {
        "f_assigned": F.col("before").rlike(r"[=:]\s*[\"']?$").cast("double"),
        "f_quoted": F.col("before").rlike("[\"']$").cast("double"),
        "f_word_before": F.col("before").rlike(r"\p{L}\s$").cast("double"),
        "f_word_after": F.col("after").rlike(r"^\s\p{L}").cast("double"),
    }
    names = [*formats, *values]
    return VectorAssembler(inputCols=names, outputCol="features").transform(spans.withColumns(values)).drop(*names)


def judge(spans: DataFrame, precision: float = 0.95) -> DataFrame:
    """Proposed spans that the trees accept; ``spans`` has a 0 or 1 ``label`` from the checked formats.

    The trees learn from all spans. The threshold is the lowest score above
    which the wanted share of spans is right, also counted over all of them:
    for this, each half is scored by trees that learned from the other. Equal
    spans in equal surroundings are in the same half. If a half has labels of
    one kind only, nothing can be calibrated and no span is accepted.
    """
    half = F.pmod(F.xxhash64("match_hash", "before", "after"), F.lit(2))
    spans = store(with_features(spans).withColumn("half", half), "proposals")
    if spans.select("half", "label").distinct().count() < 4:
        return spans.limit(0)

    def scored(rows: DataFrame, learned: DataFrame) -> DataFrame:
        trees = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=5).fit(learned)
        return trees.transform(rows).withColumn("likely", F.round(vector_to_array("probability")[1], 2))

    halves = [spans.where(F.col("half") == k) for k in (0, 1)]
    crossed = scored(halves[0], halves[1]).unionByName(scored(halves[1], halves[0]))
    levels = crossed.groupBy("likely").agg(F.sum("label").alias("right"), F.count("*").alias("n"))
    threshold, right, total = 2.0, 0, 0
    for level in levels.orderBy(F.desc("likely")).collect():  # 101 levels at most
        right, total = right + level["right"], total + level["n"]
        if right >= precision * total and level["likely"] >= 0.5:
            threshold = level["likely"]
    return scored(spans, spans).where(F.col("likely") >= threshold)


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (id, email, ip, card, phone, other), one for each row of ``docs``.

    Each column holds spans (start, end) in code points, end exclusive, in the
    order of their starts. ``other`` has what only the trees found, without
    spans that touch a checked one or a longer one of their own. Null and empty
    texts have no spans; null and repeated ids are kept as they are.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    hinted = text.rlike("[0-9@]") | text.rlike(NAMED)
    found = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("id"),
        *(find_formats(text, kind).alias(kind) for kind in FORMATS),
        F.when(hinted, proposals(text)).alias("proposed"),
    )
    found = store(found, "found")
    accepted = without_overlaps(judge(labelled(found)).where("not covered"))
    accepted = accepted.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("accepted"))
    plain = [
        F.transform(k, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias(k) for k in FORMATS
    ]
    none = F.array().cast("array<struct<start:int,end:int>>")
    return found.join(accepted, "row", "left").select(
        F.col("id").alias(id_column), *plain, F.coalesce("accepted", none).alias("other")
    )


def labelled(found: DataFrame) -> DataFrame:
    """Proposed spans of each row, whether they touch a checked span, and the label to learn.

    Checked and proposed spans of a row are put in order once. A span is touched
    if an earlier one ends after its start or a later one starts before its end.
    """
    proposed = found.where("size(proposed) > 0").select("row", F.explode("proposed").alias("span"))
    checked = found.where("size(proposed) > 0").select("row", F.explode(F.concat(*FORMATS)).alias("span"))
    both = proposed.select("row", "span.*").unionByName(
        checked.select("row", "span.start", "span.end", F.lit(-1).alias("generator")), allowMissingColumns=True
    )
    # both frames grow row by row, the second from the end; one that shrinks would be summed anew for each row
    forward = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    backward = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    of_checked = F.col("generator") == -1
    before = F.max(F.when(of_checked, F.col("end"))).over(forward)
    after = F.min(F.when(of_checked, F.col("start"))).over(backward)
    covered = F.coalesce(before > F.col("start"), F.lit(False)) | F.coalesce(after < F.col("end"), F.lit(False))
    marked = both.withColumn("covered", covered).where(~of_checked)
    return marked.withColumn("label", (F.col("covered") | F.col("before").rlike(CREDENTIAL)).cast("double"))


def without_overlaps(spans: DataFrame) -> DataFrame:
    """Spans that touch no longer span of their row; of equally long ones the first stays.

    A generator's spans never overlap. So of its spans that are as long as a
    given one, only two can touch that: the last to start no later, and the
    first to end no earlier.
    """
    by_start = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    by_end = Window.partitionBy("row").orderBy(F.desc("end")).rangeBetween(Window.unboundedPreceding, 0)
    size, beaten = F.col("end") - F.col("start"), F.lit(False)
    for k in range(len(PROPOSALS) + 1):
        own = F.when(F.col("generator") == k, F.struct("start", "end"))
        for other in (F.last(own, True).over(by_start), F.last(own, True).over(by_end)):
            other_size = other["end"] - other["start"]
            touches = (other["start"] < F.col("end")) & (F.col("start") < other["end"])
            better = (other_size > size) | ((other_size == size) & (other["start"] < F.col("start")))
            beaten = beaten | F.coalesce(touches & better, F.lit(False))
    return spans.select("row", "start", "end", beaten.alias("beaten")).where("not beaten")


def span_text(**kinds: str | Column) -> Column:
    """Spans as text, ``kind:start:end`` by kind and joined by commas."""

    def listed(kind: str, spans: str | Column) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*(listed(kind, spans) for kind, spans in kinds.items())), ",")
