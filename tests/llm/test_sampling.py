"""Tests for size-bounded stratified sampling of training data."""

import pytest
from pyspark.sql import functions as F

from forecourt.llm.sampling import stratified_sample
from tests.support.compare import values


def test_rare_classes_are_not_downsampled_and_weights_restore_class_proportions(spark):
    label = F.when(F.col("id") < 30, "rare").when(F.col("id") >= 40, "common")
    docs = spark.range(5040).withColumns(
        {"doc_id": F.col("id"), "text": F.col("id").cast("string"), "kind": label}
    )
    sample = stratified_sample(docs, docs, "kind", most_rows=500)

    class_totals = sample.rows.groupBy("target").agg(F.count("*"), F.sum("weight"))
    (_, common_count, common_weight), (_, rare_count, rare_weight) = values(
        class_totals
    )
    assert (
        sample.classes == ["common", "rare"]
        and sample.size == common_count + rare_count <= 500
    )
    assert rare_count == rare_weight >= 27 and common_weight == pytest.approx(
        5000, rel=0.15
    )
    assert values(
        stratified_sample(docs, docs.repartition(7), "kind", 500).rows
    ) == values(sample.rows)


def test_rejects_high_cardinality_label_column(spark):
    docs = spark.range(2000).selectExpr(
        "id AS doc_id", "'text' AS text", "id AS serial"
    )
    with pytest.raises(ValueError, match="distinct values"):
        stratified_sample(docs, docs, "serial", 100)
