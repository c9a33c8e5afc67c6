"""Mergeable frequency sketches, represented as DataFrames of bounded size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc_nulls_first,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from tagtide.operators.ranking import rank_tags, top_k


@dataclass(frozen=True)
class FrequentTags:
    """A Misra-Gries summary of the tags in each group (Agarwal et al., "Mergeable summaries", 2012).

    A summary has the columns ``<keys>, tag, n, slack``: at most ``capacity`` counters per group and one header row
    with a null tag. The header's ``n`` is the exact total. Its ``slack``, at most ``total / (capacity + 1)``, is an
    upper bound on how much any counter underestimates its tag's true count.
    """

    keys: Sequence[str]
    capacity: int

    def observe(self, df: DataFrame) -> DataFrame:
        """Convert rows with a ``tags`` array to the summary schema expected by ``merge``."""
        tagged = df.filter(size("tags") > 0)
        exploded = tagged.withColumn(
            "tag", explode(array_append("tags", lit(None).cast("string")))
        )
        n = when(col("tag").isNull(), size("tags")).otherwise(1)
        return exploded.select(*self.keys, "tag", n.alias("n"), lit(0).alias("slack"))

    def merge(self, summaries: DataFrame) -> DataFrame:
        """Sum the summaries, keep the top ``capacity`` counters and decrement each by the largest evicted count."""
        is_header = col("tag").isNull()
        first_evicted_rank = self.capacity + 2
        summed = summaries.groupBy(*self.keys, "tag").agg(
            F.sum("n").alias("n"), F.sum("slack").alias("slack")
        )
        top_counters = top_k(
            summed, self.keys, [desc("n"), asc_nulls_first("tag")], first_evicted_rank
        )
        decrement = F.max(
            when(col("rank") == first_evicted_rank, col("n")).otherwise(0)
        ).over(self._group())
        return (
            top_counters.withColumn("cut", decrement)
            .filter(col("rank") < first_evicted_rank)
            .select(
                *self.keys,
                "tag",
                when(is_header, col("n")).otherwise(col("n") - col("cut")).alias("n"),
                when(is_header, col("slack") + col("cut")).otherwise(0).alias("slack"),
            )
        )

    def boards(self, summary: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` tags per group as ``<keys>, rank, tag, n_estimate, total_n``.

        Estimates never undercount, and are exact for tags that were never evicted.
        """
        estimates = summary.select(
            *self.keys,
            "tag",
            (col("n") + F.max("slack").over(self._group())).alias("n_estimate"),
            F.max("n").over(self._group()).alias("total_n"),
        )
        return rank_tags(
            estimates.filter(col("tag").isNotNull()), self.keys, k, by="n_estimate"
        )

    def _group(self):
        return Window.partitionBy(*self.keys)


@dataclass(frozen=True)
class CountMin:
    """A count-min sketch (Cormode and Muthukrishnan, 2005), stored as at most ``depth * width`` rows of ``cell, n``.

    Estimates never undercount. The probability of overcounting by more than ``e / width`` of the total is below
    ``e ** -depth``.
    """

    depth: int = 5
    width: int = 1 << 16

    SCHEMA = "cell int, n bigint"

    def build(self, counts: DataFrame) -> DataFrame:
        """Build a sketch from ``tag, n`` rows."""
        return self.merge(counts.select(self._cells(), "n"))

    def merge(self, sketches: DataFrame) -> DataFrame:
        """Merge the rows of several sketches, which must have the same depth and width."""
        return sketches.groupBy("cell").agg(F.sum("n").alias("n"))

    def estimate(self, sketch: DataFrame, query_tags: DataFrame) -> DataFrame:
        """Return ``tag, n_estimate`` for every distinct tag in ``query_tags``, including unseen tags."""
        cells = (
            query_tags.select("tag")
            .distinct()
            .select("tag", self._cells())
            .join(sketch, "cell", "left")
        )
        return cells.groupBy("tag").agg(
            F.min(coalesce("n", lit(0))).alias("n_estimate")
        )

    def _cells(self) -> Column:
        cell_indices = [
            row * self.width + pmod(xxhash64(lit(row), "tag"), self.width)
            for row in range(self.depth)
        ]
        return explode(array(cell_indices).cast("array<int>")).alias("cell")
