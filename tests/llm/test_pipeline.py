"""The corpus pipeline over the smallest landed documents and over odd rows made up here."""

import os
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_every_stage_returns_documents_and_the_last_fills_sequences(spark, folder):
    pieces = pipeline.run(spark, folder).toPandas().sort_values(["sequence_id", "offset"])
    ids = {r["doc_id"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    assert len(pieces) and set(pieces["doc_id"]) <= ids
    for _, rows in pieces.groupby("sequence_id"):
        ends = rows["length"].cumsum()
        assert rows["offset"].tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= 1024
        assert len(b"".join(rows["ids"])) == 4 * ends.iloc[-1] and rows["ids"].map(zlib.crc32).tolist() == rows["ids_crc32"].tolist()


def test_stages_take_odd_rows_and_clashing_columns(spark, folder):
    """Null, empty and repeated texts; the extra columns have names that the stages use themselves."""
    schema = "doc_id long, text string, lang string, source string, lines_removed int, size long, row string, key int, n int"
    line = "a line of more than eight words that stands in two texts"
    texts = [line, f"{line}\nand one more", None, "", "x " * 50, "x " * 50]
    docs = spark.createDataFrame([(i, x, None, None if i % 2 else "s", 1, 2, "r", 3, 4) for i, x in enumerate(texts)], schema)
    for rows in (docs, docs.limit(0)):
        for _, stage in pipeline.STAGES[:-1]:
            assert stage(spark, rows, folder).columns == docs.columns
            stage(spark, rows, folder).write.format("noop").mode("overwrite").save()
    kept = pipeline.without_repeated_lines(spark, docs, folder).select("doc_id", F.col("text")).collect()
    assert {r["doc_id"]: r["text"] for r in kept} == {0: line, 1: "and one more", 2: None, 3: "", 4: "x " * 50}
