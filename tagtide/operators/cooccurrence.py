"""Exact tag co-occurrence counts, without enumerating every pair of every message.

A message with ``w`` tags has about ``w * w / 2`` pairs, so only messages with few tags are expanded directly:

* Messages with identical tags are deduplicated into one weighted set, so duplicates cost no more than one message.
* Tags that occur in exactly the same wide sets form an *equivalence class* (the ``kind`` column), and wide sets pair
  classes rather than tags: two huge messages that differ in one tag each produce three classes.
* A pair matters only if it occurs in two messages, and then it is also in a set that is not the widest of either
  class. So each class is excluded from pair generation for its widest single-message set, and pairs found elsewhere
  are looked up in that set afterwards.
* The rest of each wide set is split into tiles, which are processed in parallel.

The constants below are tuning parameters and do not affect the results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tagtide.functions.text import tags
from tagtide.operators.joins import null_safe_join, with_group_aggregates
from tagtide.operators.messages import deduplicate_messages
from tagtide.operators.network import Network, set_fingerprint
from tagtide.sinks.scratch import release, store

# A set with more tags than this is "wide".
ORDINARY_TAGS = 32
# A class with at most this many tags is cheaper to enumerate tag by tag.
MAX_LISTED_CLASS_TAGS = 16
_CLASSES_PER_TILE = 64


def count_tag_sets(messages: DataFrame, prefix: str = "#") -> DataFrame:
    """Count the messages with each distinct, sorted tag set, returning ``tags, set_id, copies``."""
    tag_set = sort_array(array_distinct(tags("text", prefix))).alias("tags")
    tagged = deduplicate_messages(messages, tag_set).filter(size("tags") > 0)
    return tagged.groupBy("tags").agg(
        F.min("message_id").alias("set_id"), count("*").alias("copies")
    )


def holders(tag_sets: DataFrame) -> DataFrame:
    """Count the messages containing each tag, returning ``tag, held``."""
    return (
        tag_sets.select(explode("tags").alias("tag"), "copies")
        .groupBy("tag")
        .agg(F.sum("copies").alias("held"))
    )


def build_cooccurrence_network(tag_sets: DataFrame) -> Network:
    """Build the network of tag pairs that co-occur in at least two messages, weighted by message count.

    ``tag_sets`` comes from ``count_tag_sets`` and is read several times, so materialise it first.
    """
    is_wide = size("tags") > ORDINARY_TAGS
    wide_set_tags = tag_sets.filter(is_wide).select(
        "set_id", "copies", explode("tags").alias("tag")
    )
    tag_classes = store(_build_tag_classes(wide_set_tags))
    pairs = _count_pairs_within_sets(tag_sets.filter(~is_wide))
    for tag_column, class_column in (("tag", "kind"), ("other", "other_kind")):
        pairs = null_safe_join(
            pairs,
            tag_classes.select("tag", "kind").toDF(tag_column, class_column),
            [tag_column],
            "left",
        )
    pairs = store(pairs)
    has_classes = expr("kind IS NOT NULL AND other_kind IS NOT NULL")
    canonical_order = {
        "kind": least("kind", "other_kind"),
        "other_kind": greatest("kind", "other_kind"),
    }
    requested_pairs = pairs.filter(has_classes).withColumns(canonical_order)
    classes = tag_classes.filter("tag = kind").drop("tag")
    class_pairs = _count_class_pairs(
        null_safe_join(
            wide_set_tags.withColumnRenamed("tag", "kind"), classes, ["kind"]
        ),
        requested_pairs,
        classes,
    )

    is_block = col("is_large") & (col("shared") > 1)
    is_edge = ~col("is_large") & (col("shared") > 1)
    # A single wide message creates no edge by itself, but adds to the weight of a pair from an ordinary message.
    combined_pairs = null_safe_join(
        requested_pairs, class_pairs, ["kind", "other_kind"]
    ).filter("together + shared > 1")
    partial_weights = (
        pairs.filter(~has_classes & (col("together") > 1))
        .select("tag", "other", "together")
        .union(
            combined_pairs.selectExpr("tag", "other", "together + if(shared = 1, 1, 0)")
        )
        .union(
            class_pairs.filter(is_edge)
            .filter("kind <> other_kind")
            .select("kind", "other_kind", "shared")
        )
    )
    edges = store(
        _symmetrise_pairs(
            partial_weights.groupBy("tag", "other").sum(), "node", "neighbour"
        ),
        replacing=[pairs],
    )
    network = Network(edges)
    if not class_pairs.filter(is_block).isEmpty():
        blocks = store(
            _symmetrise_pairs(
                class_pairs.filter(is_block).select("kind", "other_kind", "shared"),
                "kind",
                "other_kind",
            )
        )
        members = tag_classes.join(blocks.select("kind").distinct(), "kind").selectExpr(
            "tag AS node", "kind"
        )
        network = Network(edges, store(members), blocks)
    release(tag_classes, class_pairs)
    return network


def _symmetrise_pairs(pairs: DataFrame, first: str, second: str) -> DataFrame:
    """Emit each weighted pair in both directions, and self-loops only once."""
    endpoints = pairs.toDF("a", "b", "weight").withColumn(
        "end", explode(array_distinct(array("a", "b")))
    )
    return endpoints.selectExpr("end", "if(end = a, b, a)", "weight").toDF(
        first, second, "weight"
    )


def _count_pairs_within_sets(tag_sets: DataFrame) -> DataFrame:
    exploded = tag_sets.select(
        "tags", "copies", posexplode("tags").alias("index", "tag")
    )
    pairs = exploded.withColumn(
        "other", explode(F.slice("tags", col("index") + 2, ORDINARY_TAGS))
    )
    return pairs.groupBy("tag", "other").agg(F.sum("copies").alias("together"))


def _build_tag_classes(wide_set_tags: DataFrame) -> DataFrame:
    """Return ``tag, kind, is_large, holders`` for the tags in wide sets. A class is identified by its smallest tag."""
    fingerprints = wide_set_tags.groupBy("tag").agg(
        set_fingerprint("set_id").alias("sets"), F.sum("copies").alias("holders")
    )
    is_large = count("*") > MAX_LISTED_CLASS_TAGS
    with_class_stats = with_group_aggregates(
        fingerprints, ["sets"], ["tag"], first=F.min("tag"), is_large=is_large
    )
    return with_class_stats.selectExpr(
        "tag", "if(is_large, first, tag) AS kind", "is_large", "holders"
    )


def _count_class_pairs(
    set_classes: DataFrame, requested_pairs: DataFrame, classes: DataFrame
) -> DataFrame:
    """Count the wide messages containing each class pair, materialised as ``kind, other_kind, shared, is_large``.

    The result covers every pair that occurs in two such messages or in ``requested_pairs``, with
    ``kind <= other_kind``. ``is_large`` is true if either class is large.
    """
    with_widths = with_group_aggregates(
        set_classes, ["set_id"], ["kind"], width=count("*")
    )
    members = store(
        with_widths.select(struct("width", "set_id").alias("set"), "copies", "kind")
    )
    single_copy_members = members.filter("copies = 1")
    widest_sets = single_copy_members.groupBy("kind").agg(F.max("set").alias("set"))
    partial_counts = (
        _build_tiled_pairs(members.join(widest_sets, ["kind", "set"], "left_anti"))
        .union(requested_pairs.selectExpr("kind", "other_kind", "0L"))
        .union(classes.selectExpr("kind", "kind", "0L"))
        .groupBy("kind", "other_kind")
        .agg(F.sum("copies").alias("listed"))
    )
    class_info = classes.join(widest_sets, "kind", "left").select(
        "kind", struct("is_large", "holders", "set")
    )
    enriched_pairs = null_safe_join(
        null_safe_join(partial_counts, class_info.toDF("kind", "a"), ["kind"]),
        class_info.toDF("other_kind", "b"),
        ["other_kind"],
    )
    # The only set that can be missing from a pair's count is the narrower of its two classes' widest sets.
    lookups = enriched_pairs.selectExpr(
        "*",
        "CASE WHEN a.set <= b.set THEN a.set WHEN a.set > b.set THEN b.set END AS set",
        "if(a.set <= b.set, other_kind, kind) AS member",
    )
    pair_counts = lookups.join(
        single_copy_members.withColumnRenamed("kind", "member"),
        ["set", "member"],
        "left",
    ).selectExpr(
        "kind",
        "other_kind",
        "if(kind = other_kind, a.holders, listed + zeroifnull(copies)) AS shared",
        "a.is_large OR b.is_large AS is_large",
    )
    return store(pair_counts, replacing=[members])


def _build_tiled_pairs(members: DataFrame) -> DataFrame:
    """Generate each set's class pairs by hashing its classes into bands.

    Each tile pairs two bands, so the tile size does not depend on the set size.
    """
    num_bands = ceil(col("set.width") / _CLASSES_PER_TILE)
    band = col("own")
    other_band = col("facing")
    a = col("a")
    b = col("b")
    tiles = (
        members.withColumn("own", pmod(xxhash64("kind"), num_bands))
        .withColumn("facing", explode(sequence(lit(0), num_bands - 1)))
        .groupBy(
            "set",
            "copies",
            least(band, other_band).alias("row"),
            greatest(band, other_band).alias("column"),
        )
        .agg(
            collect_list(when(band <= other_band, col("kind"))).alias("a"),
            collect_list(when(band >= other_band, col("kind"))).alias("b"),
        )
    )
    return (
        tiles.withColumn("a", explode(a))
        .withColumn("b", explode(b))
        .filter((col("row") < col("column")) | (a < b))
        .select(least(a, b).alias("kind"), greatest(a, b).alias("other_kind"), "copies")
    )
