"""Every operator keeps all rows of a table full of odd ones, and takes an empty table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from boxoffice.llm import (
    language, licenses, mixing, packing, quality_classifier, quality_rules, secrets, simhash, vector_search,
)


def sized(docs):
    return docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"),
                       mixing.place_in_order(F.col("doc_id"), F.col("text")).alias("place")).checkpoint()


def row_by_row(labels):
    """Operators that give one result for every row."""
    return {
        "secrets": lambda d: d.select(secrets.secret_spans(F.col("text")).alias("s")),
        "masking": secrets.mask_secrets,
        "rules": lambda d: d.select(quality_rules.judged(F.col("text"), quality_rules.learn_rules(d, labels)).alias("v")),
        "quality": lambda d: d.select(
            quality_classifier.quality_score(F.col("text"), quality_classifier.learn_quality(d, labels)).alias("q")),
        "languages": lambda d: d.select(language.language_of(F.col("text"), language.learn_languages(d, 5)).alias("l")),
        "near copies": lambda d: simhash.near_groups(
            d.select(F.col("doc_id").alias("id"), simhash.fingerprints(F.col("text")).alias("fingerprint"))),
        "licences": lambda d: licenses.scan_licences(d, ["doc_id", "row"]),
        "mix": lambda d: mixing.with_copies(sized(d), mixing.plan_mix(sized(d))),
        "packing": lambda d: packing.pack(d).where("piece = 0"),
    }


@pytest.mark.parametrize("name", row_by_row(None))
def test_one_result_for_every_row(odd_docs, odd_labels, name):
    run = row_by_row(odd_labels)[name]
    assert len(run(odd_docs).collect()) == odd_docs.count()
    assert run(odd_docs.where("false")).collect() == []


def test_defined_results_of_odd_texts(odd_docs, odd_labels):
    network = language.learn_languages(odd_docs, 5)
    rules = quality_rules.learn_rules(odd_docs, odd_labels)
    found = odd_docs.where("doc_id in (2, 3, 4, 6)").select(
        language.language_of(F.col("text"), network)["lang_pred"].alias("lang"), simhash.fingerprints(F.col("text")).alias("f"),
        quality_rules.judged(F.col("text"), rules)["kept"].alias("kept"), "doc_id").collect()
    assert {r["lang"] for r in found} == {"und"} and not any(r["kept"] for r in found)
    assert all(r["f"] == 0 for r in found if r["doc_id"] != 6)


def test_filters_keep_the_columns_and_one_of_each_repeat(odd_docs, odd_labels):
    kept = simhash.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [(r["doc_id"], (r["text"] or "")[:20]) for r in kept.collect()]
    # repeats of document 1 and its longer copy fall together, and so do all texts without words
    assert len(texts) == len(set(texts)) == kept.select("doc_id", "text").distinct().count()
    assert (1, "Another text") in texts and sum(not t.strip() for _, t in texts) == 1
    assert quality_rules.keep_good(odd_docs, odd_labels).columns == odd_docs.columns
    assert mixing.mixed(odd_docs).columns == odd_docs.columns


def test_vectors_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 1.0]), (1, [1.0, 1.0]), (2, None), (3, [None, 1.0]), (4, [nan, 1.0]), (5, [inf, 0.0]),
            (6, [1.0, 1.0]), (6, [1.0, 1.0]), (7, [2.0]), (8, []), (None, [1.0, 1.0]), (9, [3e38, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select(
        "vec_id", vector_search.scaled(F.col("embedding")).alias("vector")).where("vector is not null and vec_id is not null")
    found = vector_search.top_k(vectors, vectors.where("vec_id = 0"), 6).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [9, 1, 6, 6, 7, 8]
    assert [r["score"] for r in found] == [2**63 - 1, *[2 * 1024**2] * 4, 0]
    assert vector_search.top_k(vectors.where("false"), vectors.where("false")).collect() == []
