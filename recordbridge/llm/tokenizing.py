"""Job that turns a snapshot's documents into token ids and checks the way back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordbridge.llm.splitting import PATTERN
from recordbridge.llm.tokens import decode, encode, ids_text_sha256, read_ranks

#: Rank file, in the folder that the environment variable TOKENIZER_DIR names.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def rank_path() -> str:
    return "file://" + os.path.join(os.path.abspath(os.environ["TOKENIZER_DIR"]), RANK_FILE)


def document_tokens(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Per document ``doc_id, n_tokens, ids_sha256, decoded_sha256``; ``ranks`` is a rank file's path."""
    table = read_ranks(spark, ranks or rank_path())
    ids = decode(encode(spark.read.parquet(f"{folder}/documents.parquet"), table, PATTERN), table)
    return ids.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        ids_text_sha256("ids").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
