"""Build a mixed, tokenized training corpus from a table of raw documents.

Each stage processes the full output of the previous stage. Stage outputs are materialized as
Parquet under `spark.checkpoint.dir`, so losing an executor never recomputes an earlier stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm import stages
from tallyloom.session import get_session, repartition_if_needed
from tallyloom.sinks.files import write_records
from tallyloom.sources.tables import read_table
from tallyloom.storage import materialize

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("quality_rules", stages.remove_low_quality),
    ("jaccard_join", stages.remove_near_copies),
    ("mixing", stages.mix_sources),
    ("sentencepiece", stages.tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table in `data_dir`, which must also contain `labels`."""
    docs = repartition_if_needed(read_table(spark, data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir", required=True, help="holds the tables documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="gets the encoded documents as Parquet"
    )
    args = parser.parse_args()
    write_records(
        run(get_session("corpus pipeline"), args.data_dir), args.output, "parquet"
    )


if __name__ == "__main__":
    main()
