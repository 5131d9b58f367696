"""The corpus pipeline from end to end, on made-up documents with odd ids and columns."""

import random

import corpus_pipeline

WORDS = "the a of and in on snow ice wind lake river cold warm stone tree road house light night day".split()
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, round int, row_key string"


def prose(seed, count=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ing"]) for _ in range(count)).capitalize() + "."


def write(spark, tmp_path, texts):
    rows = [(i, text, "en", f"s{k % 3}", len(text or ""), k, "mine") for k, (i, text) in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(100 + k, k % 2, 0) for k in range(20)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")


def test_rows_with_shared_or_missing_ids_keep_their_texts(spark, tmp_path):
    copy, other = prose(1), prose(2)
    texts = [(3, copy), (7, copy), (7, other), (None, prose(3)), (None, prose(4)), (8, None), (9, "")]
    texts += [(100 + k, prose(10 + k) if k % 2 else "$$ 9 !! x\n" * 40) for k in range(20)]
    write(spark, tmp_path, texts)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    found = [r.text for r in kept.collect()]
    assert found.count(copy) == 1 and other in found and prose(3) in found and prose(4) in found
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {other, prose(3), prose(4), copy} & {r.text for r in encoded}
    assert all(r.ids for r in encoded)


def test_no_documents_give_no_tokens(spark, tmp_path):
    write(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
