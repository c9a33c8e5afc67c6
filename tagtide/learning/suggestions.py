"""Suggest tags for a message from its non-tag words.

The model is a table of association rules, each weighted by a tag's share of the tags used with a feature. A feature
(the ``cue`` column) is a non-tag word of a message, or its language. Every observed feature-tag pair becomes a rule.
The model is applied with ordinary joins, so neither the vocabulary nor the tags have to fit in memory.
"""

import sys
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    size,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StringType, StructType

from tagtide.functions.text import extract_plain_words, tags
from tagtide.learning.holdout import Holdout
from tagtide.operators.joins import apply_bloom_filter
from tagtide.operators.messages import deduplicate_messages
from tagtide.operators.ranking import rank_tags
from tagtide.settings import DEFAULTS, BoardSettings
from tagtide.sinks.scratch import release, store
from tagtide.sources.tables import read_messages, repartition_small_scan

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_SUGGESTIONS = 5
# Smoothing: this pseudo-count is added to each feature's message count to down-weight rare features.
PRIOR_MESSAGES = 3
# The support, in messages, at which a rule gets half its full weight.
HALF_SUPPORT = 2
# Weights are fixed-point integers, so sums and rankings do not depend on the order of addition.
_WEIGHT_SCALE = 1_000_000_000
_VOTE_SCALE = 1_000_000
# A feature added to every message. Words are never empty, so it cannot collide with one.
_FALLBACK_FEATURE = ""
# Performance tuning only; these do not affect the results.
_FIRST_DEPTH, _DEPTH_FACTOR = 32, 8
_RULES_PER_BATCH = 1 << 24
_RULES_PER_STEP = 1 << 17
_NUM_MESSAGE_GROUPS = 256
_MAX_FREQUENT_FEATURES = 100_000

_CANDIDATE_SCHEMA = (
    StructType()
    .add("message_id", "long")
    .add("family", "long")
    .add("rank", "integer")
    .add("tag", "string")
    .add("sure", "long")
    .add("cues", ArrayType(StringType()))
)


def tag_suggestion(
    spark: SparkSession, data_dir: str, settings: BoardSettings = DEFAULTS
) -> DataFrame:
    """Suggest five ranked tags for each message in the last hour that has non-tag words, ignoring its existing tags."""
    messages = read_messages(spark, data_dir)
    deduplicated = repartition_small_scan(
        store(deduplicate_messages(messages, "lang", "text"))
    )
    is_training = col("received_at") < Holdout.of(messages).cut
    rules = store(learn_rules(deduplicated.where(is_training), settings.prefix))
    return suggest_tags(deduplicated.where(~is_training), rules, settings.prefix)


def learn_rules(messages: DataFrame, prefix: str = "#") -> DataFrame:
    """Learn ``cue, tag, weight`` rules. Each message contributes one vote per feature, split evenly among its tags.

    The most frequent tags are also added with zero weight under the fallback feature, which every message has. They
    pad the suggestions of messages that match too few rules.
    """
    examples = messages.select(
        _extract_features(prefix).alias("cues"),
        array_distinct(tags("text", prefix)).alias("tags"),
    )
    examples = store(examples.where(size("tags") > 0)).withColumn(
        "share", ceil(_VOTE_SCALE / size("tags"))
    )
    message_tags = examples.select("cues", "share", explode("tags").alias("tag"))
    pair_votes = (
        message_tags.withColumn("cue", explode("cues"))
        .groupBy("cue", "tag")
        .agg(F.sum("share").alias("votes"), count("*").alias("support"))
    )
    feature_votes = examples.selectExpr(
        "cues", "share * size(tags) AS votes"
    ).withColumn("cue", explode("cues"))
    totals = store(
        feature_votes.groupBy("cue").agg(
            (F.sum("votes") + PRIOR_MESSAGES * _VOTE_SCALE).alias("total")
        )
    )
    # Most rules belong to a few hot features. Broadcast their totals so that only the other rules are shuffled again.
    hot_totals = broadcast(
        store(totals.orderBy(desc("total"), "cue").limit(_MAX_FREQUENT_FEATURES))
    )
    with_totals = pair_votes.join(hot_totals, "cue").union(
        pair_votes.join(hot_totals, "cue", "left_anti").join(totals, "cue")
    )
    shrinkage = col("support") / (col("support") + HALF_SUPPORT)
    weight = ceil(_WEIGHT_SCALE * shrinkage * col("votes") / col("total")).alias(
        "weight"
    )
    top_tags = (
        message_tags.groupBy("tag")
        .count()
        .orderBy(desc("count"), "tag")
        .limit(NUM_SUGGESTIONS)
    )
    fallback_rules = top_tags.select(lit(_FALLBACK_FEATURE), "tag", lit(0))
    return with_totals.select("cue", "tag", weight).union(fallback_rules)


def suggest_tags(messages: DataFrame, rules: DataFrame, prefix: str = "#") -> DataFrame:
    """Return ``message_id, rank, tag``: each message's top tags by total rule weight over its features.

    ``messages`` must be deduplicated. A common word has a rule for nearly every tag, so rules are scanned by descending
    weight, to an increasing depth, until no unseen tag can enter a message's top k (the threshold algorithm; Fagin,
    Lotem and Naor, 2001). A tag's remaining rules are looked up only if they could change its rank. The ranking is
    identical to that of summing over all rules.
    """
    eligible = messages.where(
        col("message_id").isNotNull() & (size(extract_plain_words("text", prefix)) > 0)
    )
    lang_bucket = pmod(xxhash64("lang"), lit(_NUM_MESSAGE_GROUPS)).alias("family")
    pending = store(
        eligible.select(
            "message_id",
            lang_bucket,
            array_append(_extract_features(prefix), _FALLBACK_FEATURE).alias("cues"),
        )
    )
    depth, candidate_dfs = _FIRST_DEPTH, []
    while True:
        candidate_dfs.append(_generate_candidates(pending, rules, depth))
        pending = store(
            candidate_dfs[-1].where("tag IS NULL").select(pending.columns),
            replacing=[pending],
        )
        if pending.isEmpty():
            break
        depth *= _DEPTH_FACTOR
    candidates = reduce(DataFrame.union, candidate_dfs).where("tag IS NOT NULL")
    lookups = candidates.select("message_id", "tag", explode("cues").alias("cue"))
    matched_rules = lookups.join(
        apply_bloom_filter(rules, lookups, ["cue", "tag"]), ["cue", "tag"]
    )
    partial_scores = candidates.where("rank IS NULL").selectExpr(
        "message_id", "tag", "sure AS weight"
    )
    partial_scores = partial_scores.union(
        matched_rules.select(partial_scores.columns)
    ).repartition("message_id")
    scores = partial_scores.groupBy("message_id", "tag").agg(
        F.sum("weight").alias("score")
    )
    reranked = rank_tags(scores, ["message_id"], NUM_SUGGESTIONS, by="score").drop(
        "score"
    )
    release(pending)
    return reranked.union(candidates.where("rank IS NOT NULL").select(reranked.columns))


def _generate_candidates(
    messages: DataFrame, rules: DataFrame, depth: int
) -> DataFrame:
    """Materialise each message's candidate tags, with a score lower bound (``sure``) from each feature's top rules.

    ``rank`` is set if a message's ranking is final; otherwise each ambiguous tag lists in ``cues`` the features that
    could raise its score. If an unseen tag could still enter the top k, the message gets a null tag instead. Messages
    in one language share most features, so they are scored in batches, and a feature's top ``depth`` rules are
    shuffled once per batch rather than once per message.
    """
    batch_counts = messages.groupBy("family").agg(
        ceil(F.sum(size("cues")) * depth / _RULES_PER_BATCH).alias("batches")
    )
    batch_id = expr(
        f"family + {_NUM_MESSAGE_GROUPS} * pmod(xxhash64(message_id), batches) AS batch"
    )
    batched = messages.join(broadcast(batch_counts), "family").select(
        *messages.columns, batch_id
    )
    batch_features = store(
        batched.select(
            col("batch").alias("needed_by"), explode("cues").alias("cue")
        ).distinct()
    )
    top_rules = rank_tags(
        apply_bloom_filter(rules, batch_features, ["cue"]),
        ["cue"],
        depth + 1,
        by="weight",
    )
    rule_lists = top_rules.groupBy("cue").agg(
        expr(
            f"collect_list(struct(tag, int(weight) AS weight)) FILTER (WHERE rank <= {depth}) AS head"
        ),
        expr(f"max(if(rank > {depth}, weight, 0)) AS bound"),
        expr(f"max(if(rank = {NUM_SUGGESTIONS}, weight, 0)) AS least"),
    )
    batch_rules = batch_features.join(
        rule_lists.select("cue", "head.tag", "head.weight", "bound", "least"), "cue"
    )
    cogrouped = batched.groupBy("batch").cogroup(batch_rules.groupBy("needed_by"))
    return store(
        cogrouped.applyInArrow(_score_batch, _CANDIDATE_SCHEMA),
        replacing=[batch_features],
    )


def _score_batch(messages: pa.Table, heads: pa.Table) -> pa.Table:
    """Return the candidate tags for a batch of messages, given each feature's top rules in ``heads``.

    Tag ids are assigned in UTF-8 order so that they can break ties.
    """
    if not len(heads):
        return to_arrow_schema(_CANDIDATE_SCHEMA).empty_table()
    rule_tags = pc.list_flatten(heads["tag"])
    tag_names = rule_tags.unique().sort()
    rule_tag_ids = pc.index_in(rule_tags, tag_names).to_numpy()
    rule_weights = pc.list_flatten(heads["weight"]).to_numpy()
    rule_counts = pc.list_value_length(heads["tag"]).to_numpy()
    rule_ends = rule_counts.cumsum()
    max_unseen_weight = heads["bound"].to_numpy()
    kth_weight = heads["least"].to_numpy()

    feature_matches = pc.index_in(
        pc.list_flatten(messages["cues"]), heads["cue"].combine_chunks()
    )
    parent_idx = (
        pc.list_parent_indices(messages["cues"])
        .filter(feature_matches.is_valid())
        .to_numpy()
    )
    feature_idx = feature_matches.drop_null().to_numpy()
    # Per message, an unseen tag scores at most ``max_unseen_score`` and the k-th suggestion at least ``min_kth_score``.
    max_unseen_score, min_kth_score = np.zeros((2, len(messages)), np.int64)
    np.add.at(max_unseen_score, parent_idx, max_unseen_weight[feature_idx])
    np.maximum.at(min_kth_score, parent_idx, kth_weight[feature_idx])

    chunk_starts = np.unique(
        np.searchsorted(
            parent_idx, parent_idx[:: max(1, _RULES_PER_STEP // int(rule_counts.max()))]
        )
    )
    chunk_results = []
    for parents, features in zip(
        np.split(parent_idx, chunk_starts[1:]), np.split(feature_idx, chunk_starts[1:])
    ):
        counts = rule_counts[features]
        rule_idx = _expand_ranges(rule_ends[features], counts)
        pair_keys = np.repeat(parents * len(tag_names), counts) + rule_tag_ids[rule_idx]
        order = pair_keys.argsort()
        starts = np.flatnonzero(np.diff(pair_keys[order], prepend=-1))
        message_idx, tag_ids = np.divmod(pair_keys[order[starts]], len(tag_names))
        lower = np.add.reduceat(rule_weights[rule_idx[order]], starts, dtype=np.int64)
        upper = (
            lower
            + max_unseen_score[message_idx]
            - np.add.reduceat(
                np.repeat(max_unseen_weight[features], counts)[order], starts
            )
        )
        eligible = np.flatnonzero(upper >= min_kth_score[message_idx])
        chunk_results.append(
            _prune_candidates(
                message_idx,
                tag_ids,
                lower,
                upper,
                eligible[np.lexsort((-lower[eligible], message_idx[eligible]))],
                max_unseen_score,
            )
        )
    message_idx, tag_ids, lower, rank, is_ambiguous = map(
        np.concatenate, zip(*chunk_results)
    )

    counts = np.bincount(parent_idx)[message_idx] * is_ambiguous
    candidate_idx = np.repeat(np.arange(len(message_idx)), counts)
    features = feature_idx[
        _expand_ranges(np.searchsorted(parent_idx, message_idx, "right"), counts)
    ]
    is_scanned = np.isin(
        features * np.int64(len(tag_names)) + tag_ids[candidate_idx],
        np.arange(len(heads)).repeat(rule_counts) * len(tag_names) + rule_tag_ids,
    )
    is_pending = (tag_ids[candidate_idx] < 0) | (
        (max_unseen_weight[features] > 0) & ~is_scanned
    )
    offsets = np.searchsorted(
        candidate_idx[is_pending], np.arange(len(message_idx) + 1)
    )
    return pa.table(
        {
            "message_id": messages["message_id"].take(message_idx),
            "family": messages["family"].take(message_idx),
            "rank": pa.array(
                rank, pa.int32(), mask=np.isin(message_idx, message_idx[is_ambiguous])
            ),
            "tag": tag_names.take(pa.array(tag_ids, mask=tag_ids < 0)),
            "sure": lower,
            "cues": pa.ListArray.from_arrays(
                offsets, heads["cue"].take(features[is_pending]).combine_chunks()
            ),
        }
    )


def _expand_ranges(ends: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[end - count, end)`` into one array."""
    return np.arange(counts.sum()) + np.repeat(ends - counts.cumsum(), counts)


def _prune_candidates(
    message_idx: np.ndarray,
    tag_ids: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    order: np.ndarray,
    max_unseen_score: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return ``message_idx, tag_ids, lower, rank, is_ambiguous`` for the rows in ``order`` that can reach the top k.

    ``lower`` and ``upper`` bound each tag's score. A tag is ambiguous if its bounds differ and its interval overlaps
    another tag's. A message that needs a deeper scan keeps a single row, with tag id -1.
    """
    group_start = np.searchsorted(message_idx[order], message_idx[order])
    rank = np.arange(1, len(order) + 1) - group_start
    min_kth_score = np.zeros(len(order), np.int64)
    min_kth_score[group_start[rank == NUM_SUGGESTIONS]] = lower[
        order[rank == NUM_SUGGESTIONS]
    ]
    is_deep_enough = max_unseen_score[message_idx[order]] <= min_kth_score[group_start]
    can_reach_top_k = (upper[order] >= min_kth_score[group_start]) & (
        upper[order] > lower[order]
    )
    keep_mask = np.where(
        is_deep_enough, (rank <= NUM_SUGGESTIONS) | can_reach_top_k, rank == 1
    )
    message_idx, tag_ids, lower, upper = (
        column[order[keep_mask]] for column in (message_idx, tag_ids, lower, upper)
    )
    rank = rank[keep_mask]
    is_deep_enough = is_deep_enough[keep_mask]

    next_upper = pd.Series(np.roll(np.where(rank > 1, upper, -1), -1)[::-1])
    max_later_upper = next_upper.groupby(message_idx[::-1]).cummax().to_numpy()[::-1]
    overlaps = (max_later_upper >= lower) | ((rank > 1) & (upper >= np.roll(lower, 1)))
    return (
        message_idx,
        np.where(is_deep_enough, tag_ids, -1),
        lower,
        rank,
        ~is_deep_enough | (overlaps & (upper > lower)),
    )


def _extract_features(prefix: str) -> Column:
    """Return a message's distinct lowercase words and its language, prefixed with a space to avoid collisions."""
    words = array_distinct(transform(extract_plain_words("text", prefix), F.lower))
    return array_append(words, concat_ws("", lit(" "), "lang"))
