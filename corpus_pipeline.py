"""From raw documents to a training mix, in five stages.

Each stage takes the Spark session, the previous stage's output and the input table directory. It preserves the
input schema, including any extra columns. Texts are never truncated, and empty input produces empty output.
Each stage's docstring describes how it handles nulls, empty texts and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from grainsight.llm import mixing
from grainsight.llm.decontamination import remove_contaminated
from grainsight.llm.line_dedup import remove_repeated_lines
from grainsight.llm.near_duplicates import remove_near_duplicates
from grainsight.llm.toxicity import remove_toxic
from grainsight.runtime import folder_or_new
from grainsight.session import build_session
from grainsight.sources.tables import read_table, table_path, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table.

    Null text is treated as empty. Duplicate rows and nulls in other columns get no special handling.
    """
    return remove_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents and recompute ``n_chars``.

    A shared line is kept only in the document with the smallest id, with null ids sorted last. Rows with the same
    id count as one document. A document is dropped only if all its words are removed; null and empty texts are
    left unchanged.
    """
    n_chars_type = docs.schema["n_chars"].dataType
    return remove_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast(n_chars_type)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Near-duplicates have at least 80% similarity on five-word shingles. Null ids sort last, and duplicate rows
    are reduced to one. Null and empty texts are never treated as duplicates.
    """
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words come from passages in the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows and nulls in other columns get no special handling.
    """
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to cyclic source weights of 1, 2, 3, targeting the original total word count.

    Each document is sampled at most three times. A null source sorts last. Null and empty texts are never
    sampled, and duplicate rows are sampled together.
    """
    doc_sizes = mixing.compute_document_sizes(docs)
    return mixing.apply_mix(
        docs, mixing.plan_mix(doc_sizes, mixing.assign_cyclic_weights(doc_sizes))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mix.

    Each stage's output is written as Parquet under ``spark.checkpoint.dir``.
    """
    checkpoint_dir = folder_or_new(spark, None)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), table_path(checkpoint_dir, name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="path for the mix, a new Parquet table")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
