"""Predefined corpus jobs. Each takes a Spark session and a data directory, and reads its input tables in full."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.columns import collection_literal, alias_columns
from forecourt.llm.byte_bpe import BytePairCodec
from forecourt.llm.capture_index import build_capture_index
from forecourt.llm.embedding_dedup import find_near_duplicate_vectors
from forecourt.llm.jaccard_join import cluster_similar_documents
from forecourt.llm.language import fit_language_model
from forecourt.llm.licenses import scan_licenses
from forecourt.llm.packing import pack_documents
from forecourt.llm.quality import fit_quality_model
from forecourt.llm.spot_signatures import SpotSignatures
from forecourt.llm.tables import read_table, get_tokenizer_path
from forecourt.llm.tokenization import Vocabulary
from forecourt.llm.toxicity import fit_toxicity_model
from forecourt.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from forecourt.llm.vector_codes import compress_vectors, with_label_errors
from forecourt.llm.vectors import is_valid_vector, quantise, infer_dimensions
from forecourt.llm.warc import read_archives, write_archives
from forecourt.llm.whitening import fit_whitening, scaled_deviation
from forecourt.sources.folders import create_scratch_folder, staged
from forecourt.sources.readers import create_literal_df

BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

URL_RULES = (
    {"host": "net", "path": "/", "verdict": BLOCK},
    {"host": "example.net", "path": "/en/", "verdict": ALLOW},
    {"host": "example.com", "path": "/de/", "verdict": BLOCK},
    {"host": "org", "path": "/fr/", "verdict": ALLOW},
)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% marked ``held_out`` are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    model = fit_language_model(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), model.predict("text").alias("language")
    )
    return predictions.select("doc_id", "held_out", "language.*")


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    codec = BytePairCodec.load(get_tokenizer_path(BYTE_PAIR_RANKS, tokenizer_dir))
    return codec.encode(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(codec.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and top-grade probability, with ``selected`` set if that is at least 0.5.

    Ratings for the 20% marked ``held_out`` are excluded from training, so they can be used to evaluate the model.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    graded = docs.select(
        "doc_id", held_out.alias("held_out"), model.grade("text").alias("quality")
    )
    return graded.select("doc_id", "held_out", "quality.*").withColumn(
        "selected", F.col("tail_probability") >= 0.5
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic. The 20% marked ``held_out`` are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def file_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's declared licence, falling back to the nearest licence file up the directory tree."""
    return scan_licenses(read_table(spark, data_dir, "files"))


def ngram_jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity of at least 0.75."""
    return cluster_similar_documents(read_table(spark, data_dir, "documents"))


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by spot signatures, which match the same prose regardless of surrounding boilerplate."""
    return SpotSignatures().classes(read_table(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster within its label, at a cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and the matching rule from `URL_RULES`."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def mixture_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in 4096-token sequences that preserve the corpus's source proportions."""
    return build_packed_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def whitened_embeddings(
    spark: SparkSession, data_dir: str, steps: int = 64, offset: int = 1_000_000
) -> DataFrame:
    """Return each valid vector's 16 whitened components, one per row, with whitening fitted on the distinct vectors.

    Vectors are quantised first, so near duplicates count once and ``deviation`` is exact. ``n`` is the number of
    distinct vectors, ``explained`` the component's explained variance ratio, and ``identity_error`` that of the fit.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    quantised_df = staged(
        embeddings.select("vec_id", quantise("embedding", steps, offset).alias("x"))
    )
    valid_df = quantised_df.filter(
        is_valid_vector("x", infer_dimensions(quantised_df, "x"))
    )
    distinct_df = staged(valid_df.select("x").distinct())
    whitening, (count, deviation) = fit_whitening(distinct_df, "x"), scaled_deviation(
        distinct_df, "x"
    )
    whitened_df = valid_df.select(
        "vec_id", deviation.alias("deviation"), whitening.apply("x").alias("components")
    )
    return whitened_df.select(
        "*", F.posexplode("components").alias("place", "whitened")
    ).select(
        "vec_id",
        *alias_columns(component=F.col("place") + 1, n=F.lit(count).cast("long")),
        "deviation",
        "whitened",
        F.get(
            collection_literal(whitening.explained.tolist(), "array<double>"), "place"
        ).alias("explained"),
        F.lit(whitening.identity_error).alias("identity_error"),
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid vector's four-byte code in hex, its error, its label's error and the codebook digest."""
    encoded, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings"))
    return with_label_errors(encoded).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.digest()).alias("codebooks_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return their sorted capture index.

    If `archive_dir` is not set, the archives are written to shared scratch space.
    """
    archives = write_archives(
        read_table(spark, data_dir, "pages"),
        archive_dir or create_scratch_folder(spark, "warc").path,
    )
    index = build_capture_index(read_archives(archives))
    leading_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return index.select(*leading_cols, *index.drop(*leading_cols).columns)


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the standard vocabulary and return each piece with its token ids and their checksum."""
    pieces = pack_documents(
        docs,
        Vocabulary.load(get_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir)),
        END_OF_DOCUMENT,
    )
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "token_ids",
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
