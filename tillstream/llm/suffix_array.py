"""Suffix and longest common prefix (LCP) arrays over symbol sequences, as DataFrames.

Suffixes are sorted by prefix doubling (Manber and Myers, "Suffix Arrays", 1993). Only distinct
rank pairs are sorted, so a prefix shared by most sequences adds just one row to the sort.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.shuffles import add_row_index, checkpoint_and_cleanup

_END_SENTINEL = -1


@dataclass(frozen=True)
class SuffixArray:
    # The input rows, each with its suffix's dense ``rank``. Equal suffixes share a rank.
    suffixes: DataFrame
    size: int
    # Per doubling round, maps each new ``rank`` to the ranks of its ``first`` and ``second`` half.
    halves: tuple[DataFrame, ...]

    @classmethod
    def of(cls, symbols: DataFrame, sequence_cols: list[str]) -> SuffixArray:
        """Build the suffix array of the sequences identified by ``sequence_cols``.

        Each row is one ``symbol`` at a ``position`` in its sequence. Each sequence is processed
        within a single task.
        """
        window_spec = Window.partitionBy(*sequence_cols).orderBy("position")
        symbols = checkpoint_and_cleanup(symbols)
        alphabet, size = add_row_index(
            symbols.select("symbol").distinct(), ["symbol"], "rank"
        )
        suffixes = symbols.join(alphabet, "symbol")
        rank_tables = []
        key_cols = ["first", "second"]
        while True:
            second_rank = F.lead("rank", 2 ** len(rank_tables), _END_SENTINEL).over(
                window_spec
            )
            pairs = checkpoint_and_cleanup(
                suffixes.withColumn("second", second_rank).withColumnRenamed(
                    "rank", "first"
                )
            )
            ranks, new_size = add_row_index(
                pairs.select(key_cols).distinct(), key_cols, "rank"
            )
            # If doubling the prefix length breaks no ties, the ranks have converged.
            if new_size == size:
                ranked_suffixes = pairs.drop("second").withColumnRenamed(
                    "first", "rank"
                )
                return cls(ranked_suffixes, size, tuple(rank_tables))
            suffixes = pairs.join(ranks, key_cols).drop(*key_cols)
            size = new_size
            rank_tables.append(ranks)

    def common_prefixes(self) -> DataFrame:
        """Return each ``rank`` and ``lcp``, its common prefix length with the previous rank.

        Each pair of ranks is traced back through the doubling rounds. If the first halves match,
        their length is added to the LCP and the second halves are compared next.
        """
        spark = self.suffixes.sparkSession
        ranks = spark.range(self.size).toDF("rank")
        lcp_df = ranks.selectExpr("rank", "0L AS lcp", "rank - 1 AS a", "rank AS b")
        for level, rank_table in reversed(list(enumerate(self.halves))):
            for side in ("a", "b"):
                rank_pair = F.struct("first", "second").alias(f"of_{side}")
                lcp_df = lcp_df.join(
                    rank_table.select(F.col("rank").alias(side), rank_pair),
                    side,
                    "left",
                )
            first_halves_match = F.col("of_a.first") == F.col("of_b.first")
            lcp_df = lcp_df.select(
                "rank",
                (
                    F.col("lcp") + F.when(first_halves_match, 2**level).otherwise(0)
                ).alias("lcp"),
                F.when(first_halves_match, F.col("of_a.second"))
                .otherwise(F.col("of_a.first"))
                .alias("a"),
                F.when(first_halves_match, F.col("of_b.second"))
                .otherwise(F.col("of_b.first"))
                .alias("b"),
            )
        return lcp_df.select("rank", "lcp")
