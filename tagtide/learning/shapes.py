"""Clustering of tags by their usage distribution over time."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    call_function,
    col,
    count_if,
    lit,
    transform,
    unix_micros,
    when,
)

from tagtide.operators.messages import explode_tags
from tagtide.settings import DEFAULTS, BoardSettings
from tagtide.sinks.batches import BatchTable
from tagtide.sinks.scratch import job_folder, store
from tagtide.sources.tables import read_messages

NUM_BINS = 12
NUM_CLUSTERS = 6
MIN_USES = 10
CLUSTER_SCHEMA = "cluster int, tags bigint, mean_shape array<double>, kind string"

# Minimum share of uses in a single bin for "flare", and in one half of the time range for "riser" or "fader".
_FLARE_SHARE_THRESHOLD = 0.25
_HALF_SHARE_THRESHOLD = 0.65


def trend_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoardSettings = DEFAULTS,
) -> DataFrame:
    """Cluster tags with at least ten uses by shape: their usage shares in twelve equal bins of the table's time range.

    Writes each cluster's mean shape and trend type (``kind``) to the ``clusters`` table.
    """
    shapes = store(compute_tag_shapes(read_messages(spark, data_dir), settings.prefix))
    if shapes.isEmpty():
        clustered = shapes.withColumn("cluster", lit(0))
    else:
        # The block solver fails when there are fewer distinct shapes than clusters.
        kmeans = KMeans(
            predictionCol="cluster",
            k=NUM_CLUSTERS,
            solver="row",
            maxIter=50,
            tol=1e-3,
            seed=1,
        )
        features_df = shapes.withColumn("features", array_to_vector("shape"))
        clustered = kmeans.fit(features_df).transform(features_df)

    mean_shape = array([avg(col("shape")[index]) for index in range(NUM_BINS)]).alias(
        "mean_shape"
    )
    centroids = clustered.groupBy("cluster").agg(F.count("*").alias("tags"), mean_shape)
    clusters_table = BatchTable(
        job_folder(spark, output_dir, "trend-shapes") / "clusters", CLUSTER_SCHEMA
    )
    clusters_table.add(centroids.withColumn("kind", _classify_shape(col("mean_shape"))))
    return clustered.select("tag", "n", "peak_bin", "cluster")


def compute_tag_shapes(messages: DataFrame, prefix: str = "#") -> DataFrame:
    """Return ``tag, n, peak_bin, shape`` rows. Bins are left-inclusive; the last also includes the latest arrival."""
    arrival_us = unix_micros("received_at")
    start_us, end_us = (
        lit(value).cast("bigint")
        for value in messages.agg(F.min(arrival_us), F.max(arrival_us)).first()
    )
    bin_index = when(
        arrival_us < end_us,
        call_function("div", (arrival_us - start_us) * NUM_BINS, end_us - start_us),
    ).otherwise(NUM_BINS - 1)
    bin_counts = array(
        [count_if(col("bin") == index) for index in range(NUM_BINS)]
    ).alias("counts")
    tag_uses = explode_tags(messages, bin_index.alias("bin"), prefix=prefix)
    histograms = tag_uses.groupBy("tag").agg(F.count("*").alias("n"), bin_counts)
    return histograms.filter(col("n") >= MIN_USES).select(
        "tag",
        "n",
        (array_position("counts", array_max("counts")) - 1)
        .cast("int")
        .alias("peak_bin"),
        transform("counts", lambda count: count / col("n")).alias("shape"),
    )


def _classify_shape(shape: Column) -> Column:
    second_half_share = sum(shape[index] for index in range(NUM_BINS // 2, NUM_BINS))
    return (
        when(array_max(shape) >= _FLARE_SHARE_THRESHOLD, "flare")
        .when(second_half_share >= _HALF_SHARE_THRESHOLD, "riser")
        .when(second_half_share <= 1 - _HALF_SHARE_THRESHOLD, "fader")
        .otherwise("steady")
    )
