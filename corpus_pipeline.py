"""Build a training mixture from raw documents: toxicity filtering, deduplication, decontamination and domain mixing.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES_DIR OUTPUT

Each stage takes the previous stage's output, and reads labels and the benchmark from the tables directory.
All stages but the last preserve the input columns, including extra ones. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm.decontamination import drop_contaminated
from eventlens.llm.line_dedup import SENTENCES, drop_repeated_lines
from eventlens.llm.minhash import SimilarityConfig
from eventlens.llm.mixing import sample_mixture
from eventlens.llm.near_dedup import drop_near_duplicates
from eventlens.llm.queries import fit_balanced_rates
from eventlens.llm.tables import read_corpus_table
from eventlens.llm.toxicity import drop_toxic, train_toxicity
from eventlens.session import releasing_shuffles, new_scratch_path, session_builder
from eventlens.sources.folders import create_table, require_output_absent


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels and drop toxic documents. Null and empty texts are kept; ids are ignored."""
    model = train_toxicity(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return drop_toxic(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, then passages within lines, keeping the first occurrence.

    Documents that contain only duplicate content are dropped. Null and empty texts and rows without an id pass
    through unchanged. Duplicate rows count as one document and are all kept.
    """
    with releasing_shuffles(spark):
        line_deduped = create_table(
            drop_repeated_lines(docs),
            new_scratch_path(spark, "deduplicated-lines"),
            "zstd",
        )
    # Short sentences that appear inline in many documents are common phrases, so don't treat them as duplicates.
    return drop_repeated_lines(
        line_deduped, min_chars=150, unit=SENTENCES, common_docs=None
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and one copy of each duplicate row.

    Texts without words and rows without an id are kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents sharing a word 10-gram with a benchmark item. Null and empty texts are kept; ids are ignored."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample to balance domains, adding ``rate`` and ``copy``. Texts without words are excluded."""
    return sample_mixture(docs, fit_balanced_rates(spark, docs, sf_dir))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_domains),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared folder."""
    scratch_dir = new_scratch_path(spark, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_output = stage(spark, docs, sf_dir)
        with releasing_shuffles(spark):
            docs = create_table(stage_output, f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables_dir", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mixture")
    args = parser.parse_args()
    spark = session_builder("corpus pipeline").getOrCreate()
    require_output_absent(spark, args.output)
    create_table(run(spark, args.tables_dir), args.output)


if __name__ == "__main__":
    main()
