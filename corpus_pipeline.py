"""Transform raw documents into packed training sequences, materializing every stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.frames import read_table
from quayside.llm import stages
from quayside.tables.workspace import freeing_scratch, new_scratch_path

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("substring_dedup", stages.cut_repeated_passages),
    ("source_mixing", stages.sample_target_mix),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each output as Parquet for the next stage to read.

    A stage's scratch tables are cleaned up as soon as its output is written.
    """
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with freeing_scratch():
            result_df = stage(spark, df, sf_dir)
            result_df.write.parquet(path)
        df = spark.read.schema(result_df.schema).parquet(path)
    return df
