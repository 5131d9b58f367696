"""The text operators against plain versions of what they promise, on small made-up rows."""

import hashlib
import itertools
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

import corpus_pipeline
from frostline.llm import (
    byte_pairs,
    fingerprints,
    language,
    lines,
    mixing,
    neighbours,
    personal_data,
    quality,
    shingle_join,
    token_counts,
)
from frostline.llm.batches import connected_components

DOCS = "doc_id long, text string, lang string, source string, score string"
WORDS = "the a of and in on snow ice wind lake river cold warm stone tree road house light night day".split()
#: Texts that are easy to get wrong: none, blank, long without breaks, signs, other scripts, special strings.
ODD = [None, "", "   \n\n ", "x" * 3000, "!!! ??? ...", "漢字かな 😀 naïve café", "a<|endoftext|>b", "\x1c\x85　 it's 'LL 12.5%"]


def prose(rng, count):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ing"]) for _ in range(count))


def documents(spark, texts, **columns):
    rows = [(k, t, columns.get("lang", {}).get(k, "en"), f"s{k % 12}", "kept") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    return ODD + [prose(rng, rng.randint(1, 300)) for _ in range(40)]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_components_match_a_plain_search(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [(k, k + 1) for k in range(300, 340)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    parent = {x: x for e in edges for x in e}
    for _ in parent:
        for a, b in edges:
            parent[a] = parent[b] = min(parent[a], parent[b])
    assert got == {n: parent[n] for n in got} and set(got) == {x for a, b in edges if a != b for x in (a, b)}


def test_token_counts_match_the_library(spark, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    path = vocabulary("byte_bpe_50k.json")
    got = token_counts.count_tokens(documents(spark, texts), path, chunk_chars=64, overlap_chars=3).collect()
    want = {k: len(library.encode(t or "", add_special_tokens=False).ids) for k, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in got} == want
    assert {r.doc_id: r.n_bytes for r in got} == {k: len((t or "").encode()) for k, t in enumerate(texts)}


def test_byte_pairs_match_the_library_and_decode(spark, texts):
    import tiktoken

    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = byte_pairs.parse_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=token_counts.PIECES, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_pairs.encode_documents(documents(spark, texts), path)
    got = byte_pairs.decode_documents(encoded, path).collect()
    assert {r.doc_id: r.ids for r in got} == {k: library.encode_ordinary(t or "") for k, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in got} == {k: t or "" for k, t in enumerate(texts)}
    machine, split, rng = byte_pairs.MergeTransducer(ranks), regex.compile(token_counts.PIECES).findall, random.Random(2)
    for _ in range(2000):
        text = "".join(rng.choice("aeethn sdr\n.é漢1'") for _ in range(rng.randint(0, 25)))
        assert machine.encode_text(text, split).tolist() == library.encode_ordinary(text)


def test_remembered_states_of_byte_pairs_stay_small():
    with open(vocabulary("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        machine = byte_pairs.MergeTransducer(byte_pairs.parse_ranks(file.read()))
    rng = random.Random(4)
    pieces = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)).encode() for _ in range(4000)]
    tracemalloc.start()
    for piece in pieces:
        machine.encode(piece)
    held = tracemalloc.get_traced_memory()[0]
    machine.forget()
    held -= tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 2000 * len(pieces)


def test_fingerprints_follow_the_order_of_ids(spark, texts):
    rows = documents(spark, texts).unionByName(spark.createDataFrame([(None, "no id", "en", "s", "x")], DOCS))
    got = {r.doc_id: r for r in fingerprints.fingerprint_with_successors(rows).collect()}
    assert len(got) == len(texts) + 1
    for k, text in enumerate(texts):
        text, following = text or "", texts[(k + 1) % len(texts)] or ""
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        assert got[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[k].common_edited == len(os.path.commonprefix([text, edited]))
        assert fingerprints.likeness(got[k].fingerprint, got[k].edited_fingerprint) == got[k].near_edited
    assert np.mean([got[k].near_edited for k in range(8, 48)]) > 0.6


def test_equal_spans_have_equal_hashes():
    one, other = fingerprints.PrefixHashes("xxabcdefyy"), fingerprints.PrefixHashes("abcdefg")
    assert one.span(2, 8) == other.span(0, 6) != other.span(1, 7)
    assert one.common_extension(2, other, 0) == 6 and one.common_extension(0, other, 0) == 0


def plain_components(texts, width, least):
    sets = {}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(width, len(words))
        sets[k] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()
    parent = list(range(len(texts)))

    def root(k):
        return k if parent[k] == k else root(parent[k])

    for a, b in itertools.combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= round(100 * least) * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {k: (len(sets[k]), root(k)) for k in sets}


@pytest.mark.parametrize(("width", "least"), [(3, 0.9), (5, 0.8)])
def test_near_duplicates_match_all_pairs(spark, texts, width, least):
    rng, copies = random.Random(3), list(texts)
    for text in texts[8:30]:
        for changes in (0, 1, 2, 5, 9):
            words = text.split()
            for _ in range(changes):
                words[rng.randrange(len(words))] = rng.choice(WORDS).upper()
            copies.append(" ".join(words))
    got = shingle_join.near_duplicates(documents(spark, copies), width, least, block_sets=3).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain_components(copies, width, least)


def test_mix_reaches_its_targets(spark, texts):
    rows = documents(spark, texts * 5)
    places, mix = mixing.mix_sources(rows, block_words=8)
    got = mixing.words_taken(places, mix).collect()
    again = mixing.words_taken(*mixing.mix_sources(rows.repartition(5), block_words=8)).collect()
    assert sorted(got) == sorted(again) and len(got) == 5 * len(texts)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size == 2 * len(re.findall(r"[^\x20\x09-\x0D]+", (texts * 5)[r.doc_id] or ""))
        source = r.doc_id % 12
        sizes[source] += r.size
        taken[source] += r.taken
        targets[source] = r.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - targets[s]) <= 16 for s in targets)
    mixed = mixing.mixed_documents(rows, mix).collect()
    assert sum(len(r.text.split()) for r in mixed) == pytest.approx(sum(taken.values()), abs=40)
    assert {r.score for r in mixed} == {"kept"}


def test_shuffled_numbers_are_a_permutation(spark):
    sizes = [1, 2, 3, 10, 1000]
    rows = spark.createDataFrame([(n, k) for n in sizes for k in range(n)], "n long, k long")
    got = rows.select("n", "k", mixing.shuffled(F.col("k"), F.col("n"), F.lit(7)).alias("at")).collect()
    for n in sizes:
        assert sorted(r.at for r in got if r.n == n) == list(range(n))
    steps = Counter((b.at - a.at) % 1000 for a, b in itertools.pairwise(sorted(r for r in got if r.n == 1000)))
    assert max(steps.values()) < 12  # neighbours don't stay at a fixed distance


@pytest.mark.parametrize("count", [10**11, 2**62])
def test_sources_of_any_size_are_shuffled_evenly(spark, count):
    got = [r[0] for r in spark.range(20_000).select(mixing.shuffled(F.col("id"), F.lit(count), F.lit(7))).collect()]
    assert len(set(got)) == 20_000 and 0 <= min(got) and max(got) < count
    tenths = Counter(10 * at // count for at in got)
    assert all(1800 < tenths[k] < 2200 for k in range(10))


def test_targets_follow_the_weights(spark):
    rng = random.Random(8)
    for _ in range(6):
        sizes = {f"s{k}": rng.choice([0, 1, rng.randint(1, 50), rng.randint(1, 5000)]) for k in range(7)} | {None: 40}
        names = [*sorted(n for n in sizes if n), None]
        weights = {name: (3, 1, 2)[k % 3] for k, name in enumerate(names)}
        # what sources with too little room leave goes to the others, until none has too much
        full: set = set()
        while True:
            left = 1.5 * sum(sizes.values()) - sum(2 * sizes[n] for n in full)
            rate = left / max(1, sum(w for n, w in weights.items() if n not in full))
            more = {n for n in names if n not in full and rate * weights[n] > 2 * sizes[n]}
            if not more:
                break
            full |= more
        expected = {n: 2 * sizes[n] if n in full else rate * weights[n] for n in names}
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in mixing.source_targets(rows, (3, 1, 2), 1.5, 2.0).collect()}
        assert got == pytest.approx(expected)


def test_runs_that_do_not_touch_are_rows_of_their_own(spark):
    docs = documents(spark, ["a b  c d e f\tg h"])
    mix = spark.createDataFrame([(0, 0, 0, 2), (0, 0, 2, 1), (0, 0, 6, 2), (0, 1, 0, 8)], "id long, round int, first_word long, words long")
    mixed = mixing.mixed_documents(docs, mix).collect()
    assert sorted(r.text for r in mixed) == ["a b  c", "a b  c d e f\tg h", "g h"]


def test_most_documents_stay_whole_in_the_mix(spark):
    rng = random.Random(3)
    texts = [prose(rng, 200) for _ in range(120)]
    docs = documents(spark, texts).withColumn("source", F.lit("s")).withColumn("n_chars", F.length("text"))
    mixed = [r.text for r in corpus_pipeline.mix_by_source(spark, docs, "").collect()]
    assert set(texts) <= set(mixed) and sum(t in set(texts) for t in mixed) > 0.85 * len(mixed)


def test_documents_without_an_id_of_their_own_are_mixed(spark):
    rows = [(k, t, "en", "s", "kept") for k, t in ((None, "a b c"), (None, "d e"), (7, "f g h i"), (7, "j"))]
    docs = spark.createDataFrame(rows, DOCS).withColumn("n_chars", F.length("text"))
    mixed = corpus_pipeline.mix_by_source(spark, docs, "").collect()
    assert {(r.doc_id, r.text) for r in mixed} == {(r[0], r[1]) for r in rows}
    taken = mixing.words_taken(*mixing.mix_sources(docs)).collect()
    assert sorted(r.size for r in taken) == [1, 2, 3, 4] and all(r.taken in (r.size, 2 * r.size) for r in taken)


def test_boilerplate_lines_stay_once(spark):
    texts = [f"own line {k}\nmenu and login\n\nshared by few {k % 4}" for k in range(40)] + [None, ""]
    got = {r.doc_id: r for r in lines.remove_common_lines(documents(spark, texts), least_sites=10).collect()}
    assert got[0].text == texts[0] and got[40].text is None and got[41].text == ""
    for k in range(1, 40):
        assert got[k].text == f"own line {k}\n\nshared by few {k % 4}" and got[k].lines_removed == 1


def test_checked_formats_are_found_with_their_places(spark):
    # made-up addresses and numbers
    text = "é😀 mail a.b@c.example.com, call +1 (555) 010-9999 at 10.0.0.1 not 10.0.0.999; 4111 1111 1111 1111 or 4111111111111112"
    long = "1 2 " * 5000 + "a@b.c@d.e " + "x." * 5000
    got = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, [text, long, None, ""])).collect()}

    def cut(kind):
        return [text[s.start : s.end] for s in got[0][kind]]

    assert cut("email") == ["a.b@c.example.com"] and cut("ip") == ["10.0.0.1"]
    assert cut("card") == ["4111 1111 1111 1111"] and cut("phone") == ["+1 (555) 010-9999"]
    assert [len(got[1][k]) for k in ("email", "ip", "card", "phone")] == [1, 0, 0, 0]
    assert not got[2].email and not got[3].other


def test_credentials_are_proposed_whatever_they_look_like(spark):
    # made-up credentials
    text = "é😀 password=Winter2024, token: abcdefgh12 and secret = 'snowfall' but pwd:ab, a1b2c3 yes a1b2c no"
    spans = spark.createDataFrame([(text,)], "text string").select(F.explode(personal_data.proposals(F.col("text"))).alias("s"))
    got = {text[r.start : r.end] for r in spans.select("s.*").collect()}
    assert got == {"Winter2024", "abcdefgh12", "snowfall", "ab", "a1b2c3"}


def test_long_spans_are_judged_as_a_whole(spark):
    # a made-up address
    text = "x" * 300 + "12@example.com"
    rows = spark.createDataFrame([(text,)], "text string").select(F.explode(personal_data.proposals(F.col("text"))).alias("s"))
    (span,) = rows.select("s.*").collect()
    assert span.f_at == 1 and span.f_digits == 2 / len(text) and span.f_length == len(text)


def test_languages_and_quality_of_texts_not_learned_from(spark):
    rng, other = random.Random(8), "der die und ein mit auf schnee eis wind see fluss kalt warm stein baum weg".split()
    texts, langs, labels = list(ODD[:3]), {0: None, 1: "en", 2: None}, {}
    for k in range(3, 303):
        german, junk = k % 3 == 0, k % 5 == 0
        words = [rng.choice(other if german else WORDS) for _ in range(rng.randint(20, 80))]
        texts.append(" ".join(w + rng.choice(["$$$", "###"]) if junk else w for w in words))
        langs[k], labels[k] = "de" if german else "en", int(not junk)
    docs = documents(spark, texts, lang=langs)
    known = language.learn_languages(docs.where("doc_id < 200"))
    got = {r.doc_id: r for r in language.identify_languages(docs, known).collect()}
    assert [got[k].lang_pred for k in range(3)] == ["und"] * 3
    assert np.mean([got[k].lang_pred == langs[k] for k in range(200, 303)]) > 0.98
    rows = spark.createDataFrame([(k, q) for k, q in labels.items() if k < 200] + [(None, 1)], "doc_id long, quality int")
    scored = {r.doc_id: r for r in quality.score_quality(docs, quality.learn_quality(docs, rows)).collect()}
    assert len(scored) == 303 and all(0 <= r.score <= 1 for r in scored.values())
    assert np.mean([scored[k].predicted == labels[k] for k in range(200, 303)]) > 0.98


def test_neighbours_are_mostly_the_nearest(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((1500, 16))
    vectors[1000:1100] = vectors[999]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [None] + [1.0] * 15), (2003, [float("nan")] * 16), (2004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0, links=16).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    found = 0
    for query, own in itertools.groupby(sorted(got), key=lambda r: r.query_id):
        own = list(own)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5] and query not in {r.vec_id for r in own}
        scores = unit @ unit[query]
        assert all(r.score == pytest.approx(scores[r.vec_id], abs=1e-12) for r in own)
        scores[query] = -2
        found += sum(r.score >= np.sort(scores)[-5] - 1e-9 for r in own)
    assert found >= 0.9 * 5 * 30
    copies = [r.vec_id for r in sorted(got) if r.query_id == 1050]
    assert copies == [999, 1000, 1001, 1002, 1003]


def test_neighbours_within_a_group_of_near_copies(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((1000, 16))
    vectors[:300] = vectors[0] + 0.01 * rng.standard_normal((300, 16))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    got = neighbours.nearest_neighbours(table, F.col("vec_id") < 20, links=16).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    scores = unit[:20] @ unit.T
    scores[range(20), range(20)] = -2
    nearest = {(q, int(k)) for q in range(20) for k in np.argsort(-scores[q])[:5]}
    assert len(nearest & {(r.query_id, r.vec_id) for r in got}) >= 95


def test_a_large_cell_is_spread_over_tasks(spark):
    rng = np.random.default_rng(6)
    vectors = 1 + 0.001 * rng.standard_normal((4000, 8))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    points = neighbours.unit_vectors(table, "vec_id", "embedding").select("id", "unit")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        dealt = neighbours.dealt_cells(points, 4000, trees=1, seed=11).select("cell", F.spark_partition_id().alias("task"))
        tasks = dealt.groupBy("cell", "task").count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(r["count"] for r in tasks) == 4000 and max(r["count"] for r in tasks) < 1000


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (
        neighbours.nearest_neighbours(vectors, F.lit(True)),
        language.identify_languages(docs, language.learn_languages(docs)),
        quality.score_quality(docs, quality.learn_quality(docs, labels)),
        shingle_join.near_duplicates(docs),
        personal_data.find_personal_data(docs),
        token_counts.count_tokens(docs, vocabulary("byte_bpe_50k.json")),
        mixing.words_taken(*mixing.mix_sources(docs)),
        byte_pairs.encode_documents(docs, path, decoded=True),
        fingerprints.fingerprint_with_successors(docs),
        lines.remove_common_lines(docs),
    ):
        assert result.count() == 0
