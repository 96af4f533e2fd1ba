"""Cluster provinces by the distribution of their articles across editions."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editatlas.reports.coverage import count_articles_per_edition
from editatlas.runtime import materialize, materialize_with_metrics
from editatlas.storage import layout
from editatlas.storage.store import Store

NUM_CLUSTERS = 8
# K-means can produce an empty cluster, in which case it is retried with a different seed.
MAX_ATTEMPTS = 20


def cluster_provinces(
    store: Store, article_province: DataFrame, k: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each province's cluster and distance to its centroid, and store the centroids.

    A province's feature vector holds each wiki's share of its articles.
    """
    province_total = F.sum("num_articles").over(Window.partitionBy("gid"))
    shares, metrics = materialize_with_metrics(
        count_articles_per_edition(article_province).withColumn(
            "share", F.col("num_articles") / province_total
        ),
        wikis="to_json(sort_array(collect_set(wiki)))",
    )
    wikis = F.from_json(F.lit(metrics["wikis"]), "array<string>")
    provinces = materialize(
        shares.groupBy("gid")
        .agg(
            F.expr("sum(num_articles) AS num_articles"),
            F.expr("map_from_entries(collect_list(struct(wiki, share))) AS shares"),
        )
        .withColumn(
            "mix", F.transform(wikis, lambda wiki: F.zeroifnull(F.col("shares")[wiki]))
        )
        .drop("shares")
    )
    assignments = _assign_clusters(provinces, k)
    centroids = (
        assignments.select(
            "cluster", F.explode(F.map_from_arrays(wikis, "mix")).alias("wiki", "part")
        )
        .groupBy("cluster", "wiki")
        .agg(F.expr("avg(part) AS share"))
    )
    centroid_vectors = (
        store.replace(layout.CLUSTER_CENTRES, centroids)
        .groupBy("cluster")
        .agg(F.expr("sort_array(collect_list(struct(wiki, share))).share AS centre"))
    )
    squared_diffs = "zip_with(mix, centre, (own, mean) -> pow(own - mean, 2))"
    distance = f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance"
    return assignments.join(centroid_vectors, "cluster").selectExpr(
        "gid", "num_articles", "cluster", distance
    )


def _assign_clusters(provinces: DataFrame, k: int) -> DataFrame:
    distinct_vectors = sorted(
        row.mix for row in provinces.select("mix").distinct().take(k + 1)
    )
    if len(distinct_vectors) <= k:
        centroids = F.lit(distinct_vectors).cast("array<array<double>>")
        cluster_id = F.array_position(centroids, F.col("mix")).cast("int") - 1
        return provinces.withColumn("cluster", cluster_id)
    features_df = provinces.withColumn("features", array_to_vector("mix"))
    for seed in range(MAX_ATTEMPTS):
        model = KMeans(
            k=k, seed=seed, maxIter=500, tol=1e-9, predictionCol="cluster"
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(features_df).drop("features")
    raise RuntimeError(f"k-means did not fill {k} clusters in {MAX_ATTEMPTS} attempts")
