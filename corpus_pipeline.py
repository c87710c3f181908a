"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output, and the data directory.
All but the last preserve the ``documents`` schema.

Those four stages handle edge cases consistently. Rows with a null id are dropped, and duplicate ids
are resolved by keeping the row whose text sorts last. Texts are never truncated. Other columns pass
through unchanged regardless of name, nulls included; only ``n_chars`` is recomputed when the text
changes. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.corpus import has_word
from tillstream.llm.jaccard import drop_near_duplicates
from tillstream.llm.line_dedup import remove_repeated_lines
from tillstream.llm.packing import pack_documents, build_training_sequences
from tillstream.llm.quality import apply_quality_rules
from tillstream.llm.queries import TRAINING_TOKENIZER
from tillstream.llm.substring_dedup import remove_repeated_substrings
from tillstream.llm.tables import read_documents, get_tokenizer_path
from tillstream.llm.vocabulary import Vocabulary
from tillstream.session import build_session, new_scratch_folder

# Slightly under 50 words of typical prose.
MIN_PASSAGE_BYTES = 250
# Catches passages of over 50 short words or table cells that fall below the byte threshold.
MIN_PASSAGE_WORDS = 51


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-host boilerplate lines and drop documents that fail the quality rules.

    Null and empty texts are rejected. Documents with a null ``source`` are grouped as one host.
    """
    return _drop_empty_documents(apply_quality_rules(docs).where("kept"), docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the occurrence in the document with the lowest id.

    Documents with null text or no remaining words are dropped.
    """
    return _drop_empty_documents(remove_repeated_lines(docs), docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates with a Jaccard similarity of at least 0.8 over five-word shingles.

    The lowest id in each group is kept. Null and empty texts never match, so they are retained.
    """
    return drop_near_duplicates(docs, words=5, similarity=0.8)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every occurrence of any passage that still appears more than once.

    Documents with null text or no remaining words are dropped.
    """
    deduped_df = remove_repeated_substrings(docs, MIN_PASSAGE_BYTES, MIN_PASSAGE_WORDS)
    return _drop_empty_documents(deduped_df, docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into 1,024-token sequences, returning one row per piece.

    Every row is packed; null or empty text yields only the end token. Other columns are dropped.
    """
    return pack_documents(
        docs, Vocabulary.from_tokenizer_file(get_tokenizer_path(TRAINING_TOKENIZER))
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Each stage's output is written as Parquet to ``out_dir/<stage name>`` and read back as the next
    stage's input. ``out_dir`` defaults to a new scratch directory on shared storage.
    """
    out_dir = out_dir or new_scratch_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, write padded sequences alongside the stage outputs, and print row counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument(
        "out", help="a new folder for each stage's result and the sequences"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(args.local)
    pieces = run(spark, args.data, args.out)
    build_training_sequences(pieces).write.parquet(f"{args.out}/sequences")
    for name in [*dict(STAGES), "sequences"]:
        print(name, spark.read.parquet(f"{args.out}/{name}").count(), sep="\t")


def _drop_empty_documents(cleaned_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Drop documents with no words, recompute ``n_chars``, and cast to the schema of ``docs``."""
    non_empty_df = cleaned_df.where(has_word(F.col("text"))).withColumn(
        "n_chars", F.length("text")
    )
    return non_empty_df.select(
        *(F.col(f"`{f.name}`").cast(f.dataType) for f in docs.schema)
    )


if __name__ == "__main__":
    main()
