"""A weighted, undirected graph that stores its densest subgraphs as blocks rather than explicit edges."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    when,
    xxhash64,
)

from tagtide.operators.joins import null_safe_join
from tagtide.operators.ranking import top_k
from tagtide.sinks.scratch import release, store


@dataclass(frozen=True)
class Network:
    """A graph in which the weight between two nodes is their link weight plus the block weight between their kinds.

    * ``links`` holds ``node, neighbour, weight`` in both directions. A self-loop holds a node's internal weight.
    * ``members`` holds ``node, kind`` for the nodes that have a kind.
    * ``blocks`` holds ``kind, other_kind, weight`` in both directions. The weight applies to every pair of distinct
      nodes with one from each kind. The two kinds may be the same.

    All three are materialised tables. ``members`` and ``blocks`` are None if the graph has no blocks.
    """

    links: DataFrame
    members: DataFrame | None = None
    blocks: DataFrame | None = None

    def volumes(self) -> DataFrame:
        """Return each node's weighted degree and self-loop weight as ``node, volume, inside``."""
        weights = self.links.selectExpr(
            "node", "weight", "if(node = neighbour, weight, 0) AS inside"
        )
        if self.blocks is not None:
            zero_shares = self.members.selectExpr("node", "0L AS share")
            weights = weights.union(self.block_flows(zero_shares))
        return weights.groupBy("node").agg(
            F.sum("weight").alias("volume"), F.sum("inside").alias("inside")
        )

    def block_flows(self, shares: DataFrame) -> DataFrame:
        """Return ``neighbour, weight, flow``: each member's total block weight and weighted sum of incoming ``share``.

        Iterative algorithms call this in every step, so its joins are hinted to avoid broadcasting through the driver.
        """
        member_shares = self.members.join(
            shares.select("node", "share").hint("shuffle_hash"), "node"
        )
        totals = (
            member_shares.groupBy("kind")
            .agg(count("*"), F.sum("share"))
            .toDF("other_kind", "n", "shares")
        )
        grouped_blocks = null_safe_join(
            self.blocks, totals.hint("shuffle_hash"), ["other_kind"]
        ).groupBy("kind")
        per_kind = grouped_blocks.agg(
            expr("sum(weight * n) AS weight"),
            expr("sum(weight * shares) AS flow"),
            expr("sum(if(kind = other_kind, weight, 0)) AS with_itself"),
        )
        return null_safe_join(
            member_shares, per_kind.hint("shuffle_hash"), ["kind"]
        ).selectExpr(
            "node AS neighbour",
            "weight - with_itself AS weight",
            "flow - with_itself * share AS flow",
        )

    def anchored_links(
        self,
        num_anchors: int,
        order: Sequence[Column | str],
        nodes: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``node, neighbour, weight`` for all explicit links and for the block edges that end at an anchor.

        Each weight is the sum of the link and block weights. A kind's anchors are its first ``num_anchors`` members in
        ``order``, which may reference columns of ``nodes``.
        """
        if self.blocks is None:
            return self.links
        candidates = self.members if nodes is None else self.members.join(nodes, "node")
        anchors = top_k(candidates, ["kind"], order, num_anchors).selectExpr(
            "kind AS other_kind", "node AS neighbour"
        )
        anchor_edges = null_safe_join(
            self.members, null_safe_join(self.blocks, anchors, ["other_kind"]), ["kind"]
        )
        pairs = _sum_edge_weights(
            self.links.union(
                anchor_edges.filter("node <> neighbour").selectExpr(
                    "node", "neighbour", "0L"
                )
            )
        )
        for endpoint, kind in (("node", "kind"), ("neighbour", "other_kind")):
            pairs = null_safe_join(
                pairs, self.members.toDF(endpoint, kind), [endpoint], "left"
            )
        # Give pairs outside any block a salted join key that matches no kind, to avoid skew on the null key.
        no_block = expr("node = neighbour OR kind IS NULL OR other_kind IS NULL")
        join_key = when(
            no_block, concat(lit(" "), xxhash64("node", "neighbour"))
        ).otherwise(col("kind"))
        blocks = self.blocks.withColumnRenamed("weight", "added")
        joined = pairs.withColumn("kind", join_key).join(
            blocks, ["kind", "other_kind"], "left"
        )
        return joined.selectExpr(
            "node", "neighbour", "weight + zeroifnull(added) AS weight"
        )

    def contracted(self, groups: DataFrame) -> "Network":
        """Contract each group in a ``node, group`` table into a single node.

        Groups with the same member count for every kind share a kind in the resulting network.
        """
        links = self.links
        for endpoint in ("node", "neighbour"):
            links = (
                null_safe_join(links, groups.toDF(endpoint, "group"), [endpoint])
                .withColumn(endpoint, col("group"))
                .drop("group")
            )
        if self.blocks is None:
            return Network(store(_sum_edge_weights(links)))

        kind_counts = self.members.join(groups, "node").groupBy(
            col("group").alias("node"), col("kind").alias("part")
        )
        kind_counts = store(kind_counts.count())
        members = store(
            kind_counts.groupBy("node").agg(
                set_fingerprint("part", "count").alias("kind")
            )
        )
        compositions = (
            kind_counts.join(members, "node").select("kind", "part", "count").distinct()
        )
        block_pairs = self.blocks.toDF("part", "other_part", "weight")
        block_pairs = null_safe_join(block_pairs, compositions, ["part"])
        block_pairs = null_safe_join(
            block_pairs,
            compositions.toDF("other_kind", "other_part", "other_count"),
            ["other_part"],
        )
        blocks = block_pairs.groupBy("kind", "other_kind").agg(
            expr("sum(weight * count * other_count) AS weight")
        )
        internal_weight_expr = expr(
            "sum(weight * count * (other_count - int(part = other_part))) AS weight"
        )
        internal_weights = (
            block_pairs.filter("kind = other_kind")
            .groupBy("kind")
            .agg(internal_weight_expr)
        )
        self_loops = null_safe_join(members, internal_weights, ["kind"]).select(
            "node", "node", "weight"
        )
        contracted = Network(
            store(_sum_edge_weights(links.union(self_loops))), members, store(blocks)
        )
        release(kind_counts)
        return contracted

    def tables(self) -> list[DataFrame]:
        return [
            table
            for table in (self.links, self.members, self.blocks)
            if table is not None
        ]


def set_fingerprint(*columns: str) -> Column:
    """Aggregate a group of distinct rows into an order-independent 128-bit hash, without collecting them."""
    return concat_ws(
        " ", *[F.hex(bit_xor(xxhash64(lit(seed), *columns))) for seed in (0, 1)]
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))
