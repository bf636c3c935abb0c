"""Convert raw documents into packed training sequences.

spark-submit corpus_pipeline.py <directory with documents.parquet and labels.parquet> <new output directory>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from stayscore.llm import stages
from stayscore.llm.corpus import read_documents, read_with_min_parallelism
from stayscore.session import build_session, new_temp_path
from stayscore.sources import files

STAGES = [
    ("quality_classifier", stages.select_by_importance),
    ("quality_rules", stages.apply_quality_rules),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("secret_scans", stages.redact_secrets),
    ("best_fit_packing", stages.pack_sequences),
]


def run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the packed chunks.

    Each stage writes Parquet to ``<out_dir>/<stage>``, which is read back as the next stage's input.
    ``out_dir`` defaults to a new directory under ``spark.checkpoint.dir``. Output is never overwritten: an existing
    stage directory raises an error, unless it is complete and ``resume`` is set, in which case it is reused.
    """
    out_dir = out_dir or new_temp_path(spark)
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        path = f"{out_dir}/{name}"
        if not (resume and files.exists(spark, f"{path}/_SUCCESS")):
            stage(spark, docs, data_dir).write.parquet(path)
        docs = read_with_min_parallelism(spark, path)
    return spark.read.parquet(path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="folder for the result of each stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that an earlier run completed",
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.out, arguments.resume)
