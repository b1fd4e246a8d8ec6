"""From raw documents to encoded training text: quality, rules, near copies, source mix, token ids.

Each stage takes (spark, docs, data_dir) and works on all that the one before
it kept.  ``run`` writes each stage's rows to the shared folder and reads them
again, so a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hazardlens.llm.chunk_encoding import round_trip
from hazardlens.llm.files import stored
from hazardlens.llm.near_duplicates import keep_one_of_each
from hazardlens.llm.quality_classifier import keep_good
from hazardlens.llm.quality_rules import keep_by_rules
from hazardlens.llm.source_mix import take_mix


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Number of token ids of each document, and digests of the ids and of the text they decode to."""
    return round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_by_rules),
    ("near duplicates", keep_one_of_each),
    ("source mix", take_mix),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
