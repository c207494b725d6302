"""From raw documents to sharded training data.

spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tenderlake.llm import jobs
from tenderlake.llm.documents import materialized
from tenderlake.llm.sharding import write_shards
from tenderlake.session import build_session

STAGES = [
    ("quality_classifier", jobs.keep_good),
    ("simhash_near_dedup", jobs.keep_distinct),
    ("benchmark_decontamination", jobs.keep_uncontaminated),
    ("source_mixing", jobs.mix_sources),
    ("sharding", jobs.deal_into_shards),
]


@materialized
def _run_stages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, count: int
) -> DataFrame:
    """Materialize the first `count` stages, freeing each result once the next is written."""
    if count > 1:
        docs = _run_stages(spark, docs, sf_dir, count - 1)
    _, stage = STAGES[count - 1]
    return stage(spark, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return them with `shard` and `slot` columns.

    Each stage writes its output as Parquet to the shared directory, where the next stage reads it.
    Source mixing samples some documents twice, and both rows keep the original document ID.

    The first stage drops null and blank texts, and the second removes duplicate rows. Null IDs and
    sources are treated as ordinary values, long texts are not truncated, and other columns pass
    through. Empty input produces an empty result.
    """
    return _run_stages(spark, jobs.read_table(spark, sf_dir), sf_dir, len(STAGES))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input_dir", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus pipeline"), args.input_dir), args.output_dir)


if __name__ == "__main__":
    main()
