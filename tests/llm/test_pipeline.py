"""The corpus pipeline from documents to a mix, stage by stage."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farebox.llm import language, mixing, secret_scan, similar
from farebox.sources.tables import table_path


def folder(spark, path, docs, items) -> str:
    docs.write.parquet(table_path(str(path), "documents"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(table_path(str(path), "benchmark"))
    return str(path)


def test_each_stage_takes_effect_and_keeps_the_rest(spark, tmp_path, rows, docs):
    # A made-up credential, in the text of one document.
    secret = "token = abcdef0123456789abcd"
    given = docs.withColumn("text", F.when(F.col("doc_id") == 30, F.concat("text", F.lit(f" {secret}"))).otherwise(F.col("text")))
    leaked = " ".join(rows[25][1].split()[:40])
    tables = folder(spark, tmp_path, given, [(1, leaked), (2, None)])
    before, kept = given, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, before, tables).write.parquet(f"{tmp_path}/{name}")
        before = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = before.collect()
        assert before.columns[: len(docs.columns)] == docs.columns
    ids = {name: {r.doc_id for r in found} for name, found in kept.items()}
    # Texts without letters go; then all copies of the first text but one; then the leaked document.
    assert {r[0] for r in rows if not re.search("[a-zé]", r[1] or "", re.IGNORECASE)} == {r[0] for r in rows} - ids["language_id"]
    assert ids["near_duplicates"] & {0, 1, 2} == {0} and len(ids["near_duplicates"] & set(range(15))) < 4 and ids["near_duplicates"] >= set(range(21, 61))
    assert ids["near_duplicates"] - ids["decontamination"] == {25}
    assert ids["secret_redaction"] == ids["decontamination"]
    assert all(secret not in r.text and r.n_chars in (None, len(r.text)) for r in kept["secret_redaction"])
    assert ids["source_mix"] <= ids["secret_redaction"] and len(kept["source_mix"]) > 0


def test_whole_run_on_normal_and_empty_tables(spark, tmp_path, sf001, none):
    mix = corpus_pipeline.run(spark, sf001)
    known = {r.doc_id for r in spark.read.parquet(table_path(sf001, "documents")).select("doc_id").collect()}
    assert mix.count() > 100 and {r.doc_id for r in mix.select("doc_id").collect()} <= known
    assert corpus_pipeline.run(spark, folder(spark, tmp_path / "empty", none, [])).count() == 0


@pytest.mark.parametrize("change", [similar.one_of_each, mixing.mixed, secret_scan.redacted, language.of_known_language])
def test_columns_of_any_name_survive(docs, change):
    names = ["_n", "_place", "shard", "document", "n", "key"]
    given = docs.where("doc_id > 20").select("*", *[F.concat(F.lit(name), F.col("doc_id")).alias(name) for name in names])
    made = change(given)
    found = made.select("doc_id", *names).collect()
    assert found and all(r[name] == f"{name}{r.doc_id}" for r in found for name in names)
