"""Group near-duplicate documents by LSH banding, without materialising candidate pairs.

Two documents are candidates if their sketches match on an entire band. Buckets with the same minimum member are merged
into a *candidate group*, so a document is shuffled once per candidate group rather than once per band or pair. Each
task screens and verifies the candidates in a *tile*, skips pairs it has already connected, and emits one edge per
document.

* Documents that the matcher treats as identical are deduplicated before banding.
* Large candidate groups are split into slightly overlapping tiles, which connects large clusters of near duplicates in
  linear time.
* If a split candidate group still spans several components, members outside its largest component are compared with
  all other members, tile by tile, so splitting loses no edges. Members that provably have no match can skip this pass.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from tagtide.llm.arrays import flatten_byte_strings, utf8
from tagtide.llm.groups import map_whole_groups
from tagtide.operators.graph import connected_components
from tagtide.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    with_group_aggregates,
)
from tagtide.sinks.scratch import release, store

TILE_ROWS = 1024
# When sizing tiles, this many bytes of text count as one extra row.
_BYTES_PER_ROW = 2048
# One in this many members of a large candidate group is also assigned to a second tile.
_OVERLAP_DIVISOR = 8
# Up to this many tile pairs, comparing them all is cheaper than pruning unmatchable members first.
_TILE_PAIR_THRESHOLD = 32
_INITIAL_ATTEMPTS = 8


class Matcher(ABC):
    """Near-duplicate matching strategy. A sketch starts with ``bands`` bands of ``band_bytes`` bytes (at most 8)."""

    bands: int
    band_bytes: int

    @abstractmethod
    def screen(self, sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
        """Return the row indices of ``other_sketches`` that are worth verifying, most likely match first."""

    @abstractmethod
    def verifier(self, texts: pa.Array) -> Callable[[int, int], bool]:
        """Return a predicate that runs the exact similarity check on two indices into ``texts``."""

    def hopeless(self, texts: DataFrame) -> DataFrame:
        """Return handles of ``handle, text`` rows that provably match no other row. Need not be exhaustive."""
        return texts.select("handle").limit(0)


def build_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return ``id, handle, text``, where ``handle`` is a hash key that distinguishes texts sharing an id."""
    text = utf8(text_column)
    return docs.select(
        col(id_column).alias("id"),
        xxhash64(id_column, text).alias("handle"),
        text.alias("text"),
    )


def find_duplicate_groups(
    texts: DataFrame, sketches: DataFrame, matcher: Matcher, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return ``id, group`` for each linked document, where ``group`` is the minimum id in its connected component.

    ``texts`` comes from ``build_keyed_texts``. ``sketches`` must be materialised and contain ``id, handle, sketch`` and
    a ``digest`` that is equal for equivalent texts. Rows with a null id or digest are ignored.
    """
    sketches = sketches.dropna(subset=["id", "digest"])
    canonical_ids = with_group_aggregates(
        sketches.select("id", "digest"), ["digest"], ["id"], first=F.min("id")
    )
    first_per_digest = sketches.groupBy("digest").agg(
        F.min(struct("id", "handle", "sketch")).alias("first")
    )
    deduped = store(first_per_digest.select("first.*"))

    memberships = store(_find_candidate_groups(deduped, matcher))
    candidate_sketches = deduped.join(memberships, "handle", "left_semi")
    candidates = store(
        texts.dropDuplicates(["id", "handle"]).join(
            candidate_sketches, ["id", "handle"]
        ),
        replacing=[deduped],
    )
    # Fraction of a tile that a document occupies, capped so that any two documents fit in one tile.
    load = least((1 + length("text") / _BYTES_PER_ROW) / tile_rows, lit(0.5))
    loads = candidates.select("id", "handle", load.alias("load"))
    with_tile_counts = with_group_aggregates(
        memberships.join(loads, "handle"),
        ["leader"],
        ["handle"],
        tiles=ceil(F.sum("load")),
    )
    members = store(with_tile_counts, replacing=[memberships])

    edges = _find_edges_within_tiles(
        _build_overlapping_tiles(members), candidates, matcher
    ).union(canonical_ids.select("id", "first"))
    groups = connected_components(edges).toDF("id", "group")
    split_members = members.filter("tiles > 1")
    if tile_pairs := split_members.agg(F.sum(col("load") * col("tiles") / 2)).first()[
        0
    ]:
        edges = _find_cross_tile_edges(
            split_members,
            groups,
            candidates,
            matcher,
            spare_hopeless=tile_pairs > _TILE_PAIR_THRESHOLD,
        )
        if not edges.isEmpty():
            groups = connected_components(edges.union(groups)).toDF("id", "group")
    release(candidates, members)
    return groups


def _find_candidate_groups(sketches: DataFrame, matcher: Matcher) -> DataFrame:
    """Return ``leader, handle`` for the members of every LSH bucket with more than one document."""
    width = matcher.band_bytes
    banded = sketches.select(
        "handle", "sketch", explode(lit(list(range(matcher.bands)))).alias("band")
    )
    buckets = banded.selectExpr(
        "handle",
        f"xxhash64(band, substring(sketch, band * {width} + 1, {width})) AS bucket",
    )
    with_leaders = with_group_aggregates(
        buckets, ["bucket"], ["handle"], leader=F.min("handle"), size=count("*")
    )
    return with_leaders.filter("size > 1").select("leader", "handle").distinct()


def _build_overlapping_tiles(members: DataFrame) -> DataFrame:
    salts = when(pmod("handle", lit(_OVERLAP_DIVISOR)) == 0, lit([0, 1])).otherwise(
        lit([0])
    )
    tile_indices = transform(
        salts, lambda salt: pmod(xxhash64("leader", "handle", salt), "tiles")
    )
    assignments = members.withColumn("number", explode(array_distinct(tile_indices)))
    return assignments.select(
        xxhash64("leader", "number").alias("tile"),
        "id",
        "handle",
        col("id").alias("group"),
    )


def _find_cross_tile_edges(
    members: DataFrame,
    groups: DataFrame,
    candidates: DataFrame,
    matcher: Matcher,
    spare_hopeless: bool,
) -> DataFrame:
    """Find and materialise edges between different ``groups`` in candidate groups that span multiple tiles."""
    grouped = members.join(groups, "id", "left").withColumn(
        "group", coalesce("group", "id")
    )
    flagged = with_group_aggregates(
        grouped, ["leader"], ["handle"], is_mixed=F.min("group") != F.max("group")
    )
    mixed = store(
        flagged.filter("is_mixed").select("leader", "id", "handle", "group", "load")
    )
    mixed_candidates = candidates.join(
        broadcast_if_small(mixed.select("handle")), "handle", "left_semi"
    )
    matchable = mixed
    if spare_hopeless:
        matchable = store(
            mixed.join(
                matcher.hopeless(mixed_candidates.select("handle", "text")),
                "handle",
                "left_anti",
            )
        )
    return store(
        _find_edges_within_tiles(
            _build_cross_block_tiles(matchable), mixed_candidates, matcher
        ),
        replacing=[mixed, matchable],
    )


def _build_cross_block_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles that each pair two blocks.

    Blocks outside the largest component are numbered first and paired with every block. Blocks of the largest component
    are paired only with those outer blocks.
    """
    group_stats = members.groupBy("leader", "group").agg(
        F.sum("load").alias("load"), count("*").alias("size")
    )
    largest = F.max(struct("size", "group", "load"))
    block_counts = group_stats.groupBy("leader").agg(
        largest["group"].alias("largest"),
        ceil(largest["load"]).alias("inner"),
        ceil(F.sum("load") - largest["load"]).alias("outer"),
    )
    assignments = null_safe_join(
        members, store(block_counts.filter("outer > 0")), ["leader"]
    ).selectExpr(
        "*",
        "if(`group` = largest, outer + pmod(xxhash64(handle), inner), pmod(xxhash64(handle), outer)) AS own",
        "explode(sequence(0, if(`group` = largest, outer, outer + inner) - 1)) AS facing",
    )
    tile = xxhash64("leader", least("own", "facing"), greatest("own", "facing"))
    return assignments.select(tile.alias("tile"), "id", "handle", "group")


def _find_edges_within_tiles(
    assignments: DataFrame, candidates: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return ``node, neighbour`` edges between groups that are connected within a tile."""

    def find_shard_edges(shard: pa.RecordBatch) -> pa.RecordBatch:
        shard = shard.sort_by([("tile", "ascending"), ("group", "ascending")])
        sketches = flatten_byte_strings(shard["sketch"])[0].reshape(shard.num_rows, -1)
        group_ranks = pc.rank(shard["group"], tiebreaker="dense").to_numpy()
        bounds = [
            *np.unique(shard["tile"].to_numpy(), return_index=True)[1],
            shard.num_rows,
        ]
        roots = [
            a
            + _find_tile_components(
                group_ranks[a:b], sketches[a:b], shard["text"][a:b], matcher
            )
            for a, b in pairwise(bounds)
        ]
        edges = pa.record_batch(
            {
                "node": shard["group"],
                "neighbour": shard["group"].take(np.concatenate(roots)),
            }
        )
        return edges.filter(pc.not_equal(*edges.columns))

    id_type = assignments.schema["id"].dataType.simpleString()
    rows = assignments.join(candidates, ["id", "handle"]).select(
        "tile", "group", "sketch", "text"
    )
    return map_whole_groups(
        rows, "tile", find_shard_edges, f"node {id_type}, neighbour {id_type}", 4 << 20
    )


def _find_tile_components(
    group_ranks: np.ndarray, sketches: np.ndarray, texts: pa.Array, matcher: Matcher
) -> np.ndarray:
    """Return the lowest index in each tile member's connected component.

    ``group_ranks`` identifies each member's current group and must be sorted in ascending order.
    """
    roots = np.searchsorted(group_ranks, group_ranks)
    banded = sketches[:, : matcher.bands * matcher.band_bytes].reshape(
        len(sketches), matcher.bands, -1
    )
    band_keys = banded @ (256 ** np.arange(matcher.band_bytes, dtype=np.uint64))
    get_verifier = cache(lambda: matcher.verifier(texts))

    def merge_matches(member: int, start: int, stop: int) -> None:
        candidates = start + np.flatnonzero(roots[start:stop] != roots[member])
        if len(candidates):
            candidates = candidates[
                (band_keys[candidates] == band_keys[member]).any(axis=1)
            ]
            for candidate in candidates[
                matcher.screen(sketches[member], sketches[candidates])
            ].tolist():
                if roots[candidate] != roots[member] and get_verifier()(
                    member, candidate
                ):
                    low, high = sorted((roots[candidate], roots[member]))
                    roots[roots == high] = low

    for member in range(1, len(roots)):
        # In a cluster of near duplicates, one of the first few members matches, so the rest of its group is skipped.
        merge_matches(member, 0, min(member, _INITIAL_ATTEMPTS))
        merge_matches(member, _INITIAL_ATTEMPTS, member)
    return roots
