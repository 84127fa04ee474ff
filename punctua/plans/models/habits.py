"""Models of operator effects on on-time performance."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, coalesce, col, lit

from punctua import defaults
from punctua.functions.punctuality import safe_ratio
from punctua.operators.counts import count_by_operator, count_classes, roll_up_counts
from punctua.operators.departures import read_departures, drop_null_rows
from punctua.operators.lookups import OPERATOR_KEYS
from punctua.operators.two_way import fit_two_way
from punctua.periods import Month
from punctua.scratch import checkpoint
from punctua.sources.warehouse import Source, Warehouse


def operator_route_effects(
    spark: SparkSession,
    source: Source,
    *,
    month: Month = defaults.MONTH,
    penalty: float = 100.0,
) -> DataFrame:
    """Estimate separate operator and route effects on on-time performance.

    Ridge regression models the on-time indicator as the monthly mean plus a user effect and a
    route effect. ``adjusted_share`` is the mean plus the effect: the expected on-time share of a
    user on an average route, or of a route with an average user.
    """
    departures = drop_null_rows(
        read_departures(Warehouse.open(spark, source), month), "user_key", "route_key"
    )
    counts = checkpoint(count_classes(departures, "user_key", "route_key"))
    mean = roll_up_counts(counts).select(coalesce(safe_ratio(), lit(0.0))).first()[0]
    cells = counts.select(
        col("user_key").alias("row"),
        col("route_key").alias("column"),
        col("departures").alias("cases"),
        (col("on_time") - mean * col("departures")).alias("residual"),
    )

    def summarize_effects(kind: str, effects: DataFrame) -> DataFrame:
        key = f"{kind}_key"
        return (
            roll_up_counts(counts, key)
            .join(effects.toDF(key, "effect"), key)
            .select(
                lit(kind).alias("kind"),
                col(key).alias("entity_key"),
                "departures",
                safe_ratio().alias("raw_share"),
                (mean + col("effect")).alias("adjusted_share"),
            )
        )

    user_effects, route_effects = fit_two_way(cells, penalty)
    return summarize_effects("user", user_effects).unionByName(
        summarize_effects("route", route_effects)
    )


def operator_profile_clusters(
    spark: SparkSession,
    source: Source,
    *,
    clusters: int = 4,
    min_departures: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Cluster operators by their early and late shares to help target coaching.

    Runs k-means on the two shares. Clusters are numbered from the most punctual to the least.
    """
    warehouse = Warehouse.open(spark, source)
    profiles = checkpoint(
        count_by_operator(read_departures(warehouse), warehouse.users)
        .filter(col("departures") >= min_departures)
        .select(
            *OPERATOR_KEYS,
            "departures",
            safe_ratio("early").alias("early_share"),
            safe_ratio("late").alias("late_share"),
        )
    )
    if profiles.isEmpty():
        return profiles.withColumn("cluster_no", lit(0))

    features = profiles.withColumn(
        "features", array_to_vector(array("early_share", "late_share"))
    )
    model = KMeans(k=clusters, seed=seed, maxIter=100, tol=1e-5).fit(features)
    off_schedule_shares = [float(centroid.sum()) for centroid in model.clusterCenters()]
    ranked_clusters = sorted(
        range(len(off_schedule_shares)), key=off_schedule_shares.__getitem__
    )
    cluster_no = (array_position(lit(ranked_clusters), col("prediction")) - 1).cast(
        "int"
    )
    return model.transform(features).select(
        *profiles.columns, cluster_no.alias("cluster_no")
    )
