"""The chain from documents to training windows, on odd documents made up here."""

from __future__ import annotations

import os
import random
import zlib

import pytest

import corpus_pipeline

RND = random.Random(8)
ITEM = "On the way home from school little Anna counts 5 km of fence posts and paints them all green."
GOOD = "the river runs past old stone houses and quiet gardens where people walk home at night".split()


def prose(n):
    return " ".join(RND.choice(GOOD) + RND.choice(["", "", "", "."]) for _ in range(n))


def junk(n):
    return " ".join(RND.choice(["buy$$$", "click!!!", "###", "win%%"]) for _ in range(n))


#: Numbers, names and addresses made up for the test.
ODD = {
    1000: None,
    1001: "",
    1002: prose(40_000),
    1003: ",".join(["12"] * 50_000),
    1004: "Anna " * 50_000,
    1005: f"{prose(60)} {ITEM} {prose(60)}",
    1006: f"{prose(80)} write to jo.doe@mail7.example.com {prose(20)}",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pipeline"))
    texts = {i: prose(120) if i % 2 else junk(120) for i in range(200)} | ODD
    texts |= {300 + i: texts[2 * i + 1] for i in range(10)}
    rows = [(i, t, "en", "web", None, 0.5, "x", ["y"]) for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score double, predicted string, entities array<string>"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_good_documents_once(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, kept = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, data_dir)
        assert found.dtypes == columns, name
        kept.append({r["doc_id"] for r in found.select("doc_id").collect()})
        # odd documents go on whatever their quality, so that every stage meets them
        docs = found if len(kept) > 1 else docs.filter(docs.doc_id.isin(kept[0] | set(ODD)))
    good, single, clean, masked = kept
    assert good & set(range(200)) == set(range(1, 200, 2)) and {1005, 1006} <= good
    good |= set(ODD)
    assert good - single == set(range(300, 310)) and single - clean == {1005} and masked == clean
    rows = {r["doc_id"]: r for r in found.collect()}
    assert "jo.doe" not in rows[1006]["text"] and rows[1002]["text"] == ODD[1002] and rows[1]["entities"] == ["y"]


def test_windows_hold_the_kept_documents(spark, data_dir):
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert {1, 3, 1006} <= {r["doc_id"] for r in rows} and not {0, 300, 1005} & {r["doc_id"] for r in rows}
    assert all(zlib.crc32(r["ids"]) == r["ids_crc32"] and r["offset"] + r["length"] <= 1024 for r in rows)


def test_no_documents(spark, data_dir, scratch):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").limit(0).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert corpus_pipeline.run(spark, scratch).count() == 0
