"""From raw documents to packed training sequences: quality filter, toxicity filter, near-duplicate removal, packing.

Each stage takes a Spark session, the output of the previous stage, and the directory of the corpus tables. Both
filters are trained on that directory's ``documents`` and ``labels``, so the prediction for a text does not depend on
the other rows in the stage's input.

Every stage processes texts without truncation and returns no rows for an empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm.jaccard_join import without_near_duplicates
from forecourt.llm.quality import fit_quality_model
from forecourt.llm.queries import build_packed_pieces
from forecourt.llm.tables import read_table
from forecourt.llm.toxicity import fit_toxicity_model
from forecourt.sources.folders import staged


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose probability of the top quality grade is at least 0.5, preserving all columns.

    Rows are scored on text alone, so null ids and duplicate rows get no special handling. Texts that are null or
    contain no words are dropped. If there are no ratings to train on, every row is kept.
    """
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return model.select(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose probability of being toxic is at least 0.5, preserving all columns.

    Rows are scored on text alone, so null ids and duplicate rows get no special handling. Null and empty texts are
    kept. If there are no labels to train on, every row is kept.
    """
    model = fit_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return model.without_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates, preserving all columns.

    Rows that share an id are deduplicated. Rows with a null id, a null text or a text with no words are all kept.
    """
    return without_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return tokenized document chunks, packed into sequences that each reflect the overall source distribution.

    Every row is packed once, including duplicates and rows with a null id. A null or empty text yields only the
    end-of-document token. A null source is treated as a separate source, and extra columns are dropped.
    """
    return build_packed_pieces(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = staged(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
