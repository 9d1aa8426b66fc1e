"""Build a training data mix from raw documents in five stages."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.llm import stages
from stockstrata.session import build_session
from stockstrata.sources.workspace import new_work_folder

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("line_dedup", stages.drop_boilerplate),
    ("near_dedup", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("mixing", stages.mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the corpus in ``sf_dir``, keeping stage outputs in the session's shared folder."""
    return stages.run_stages(spark, STAGES, sf_dir, new_work_folder(spark, "pipeline"))


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the pipeline into the given output folder and print document and character counts per stage."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder that gets the documents of each stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="go on after the stages that a stopped run finished",
    )
    options = parser.parse_args(arguments)
    spark = spark or build_session("corpus pipeline")
    try:
        stages.run_stages(spark, STAGES, options.corpus, options.output, options.resume)
    except FileExistsError as error:
        parser.error(str(error))
    yields_df = stages.stage_yields(spark, STAGES, options.corpus, options.output)
    sum_exprs = [F.sum(name).alias(name) for name in ("documents", "characters")]
    yields_df.groupBy("stage_no", "stage").agg(*sum_exprs).orderBy("stage_no").show()


if __name__ == "__main__":
    main()
