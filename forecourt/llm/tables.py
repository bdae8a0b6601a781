"""Access to tokenizer files and the corpus tables, each a Parquet file or directory named ``<table>.parquet``.

- ``documents``: doc_id, text, lang, source, n_chars
- ``labels``: doc_id, quality, toxic
- ``embeddings``: vec_id, embedding, label
- ``pages``: page_id, url, html
- ``files``: doc_id, path, text
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file in `tokenizer_dir`, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
