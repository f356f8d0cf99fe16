"""Stages of the corpus pipeline on documents whose ids are missing or repeated."""

import random

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_benchmark_leaks, drop_boilerplate, keep_one_of_each, run

SCHEMA = "doc_id bigint, text string, source string"


def texts(rows):
    return sorted((r.doc_id or 0, r.text) for r in rows.collect())


def test_stages_judge_each_row_by_its_text(spark, small):
    rng = random.Random(3)
    ids = [None] * 12 + [7] * 12 + [8, 9]
    own = [" ".join(f"w{rng.randrange(5000)}" for _ in range(60)) for _ in ids]
    rows = [(i, text, f"s{n}") for n, (i, text) in enumerate(zip(ids, own, strict=True))]
    expected = sorted((i or 0, text) for i, text, _ in rows)

    copies = [(None, own[-1], "x"), (10, own[-1], "x"), (7, own[12], "x"), (None, own[0], "x")]
    kept = keep_one_of_each(spark, spark.createDataFrame(rows + copies, SCHEMA), small)
    assert kept.columns == ["doc_id", "text", "source"] and texts(kept) == expected

    spread = [(i, f"{text}\nshared line", source) for i, text, source in rows]
    cleaned = texts(drop_boilerplate(spark, spark.createDataFrame(spread, SCHEMA), small))
    assert sum("shared line" in text for _, text in cleaned) == 1
    assert sorted((i, text.removesuffix("\nshared line")) for i, text in cleaned) == expected

    item = spark.read.parquet(f"{small}/benchmark.parquet").where("length(text) > 50").first().text
    leaking = [(None, f"{own[0]} {item}", "x"), (7, f"{item} {own[1]}", "x")]
    clean = drop_benchmark_leaks(spark, spark.createDataFrame(rows + leaking, SCHEMA), small)
    assert clean.columns == ["doc_id", "text", "source"] and texts(clean) == expected


CLASHING = ["n_lines_removed", "_gone", "_row", "row", "doc", "_source", "_rank", "_part", "mix_slot", "fp", "component_id", "hash"]


def test_stages_take_any_columns_and_no_rows(spark, small):
    docs = spark.createDataFrame([(i, f"text number {i} of this test", f"s{i % 3}") for i in range(9)], SCHEMA)
    docs = docs.select("*", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in CLASHING])
    for name, stage in STAGES[1:]:
        kept = stage(spark, docs, small)
        assert kept.columns[: len(docs.columns)] == docs.columns or name == "source mixing"
        rows = kept.collect()
        assert rows and all(r[c] == f"{c} {r.doc_id}" for r in rows for c in CLASHING if c != "mix_slot" or name != "source mixing")
        assert stage(spark, docs.limit(0), small).collect() == []


def test_whole_run_keeps_clean_documents_once(spark, small):
    found = run(spark, small).collect()
    given = {r.doc_id: r for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    assert len({r.doc_id for r in found}) == len(found) > len(given) / 3
    assert sorted(r.mix_position for r in found)[0] == 0 and len({r.mix_position for r in found}) == len(found)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{small}/labels.parquet").collect()}
    assert {labels[r.doc_id] for r in found if r.doc_id in labels} == {1}
