"""Legislators clustered by how they split their spending across categories.

Each legislator becomes a vector of category shares (one dimension per
expense category, a bounded set); k-means from Spark ML groups peers, and a
legislator far from its cluster centre (beyond mean + 2 standard deviations
of its cluster's distances) is flagged as an unusual profile.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verba.operators import broadcast_if_small


def spending_profile_clusters(expenses: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster, distance to centre and an unusual-profile flag per legislator."""
    per_cat = expenses.where(F.col("valor_liquido").isNotNull()).groupBy("deputado_id", "tipo_despesa").agg(
        F.sum("valor_liquido").cast("double").alias("v"))
    total = F.sum("v").over(Window.partitionBy("deputado_id"))
    shares = per_cat.withColumn("share", F.when(total > 0, F.col("v") / total).otherwise(F.lit(0.0)))
    shares = shares.withColumn("cat", F.coalesce("tipo_despesa", F.lit("(sem categoria)")))
    wide = shares.groupBy("deputado_id").pivot("cat").agg(F.first("share")).na.fill(0.0)
    feats = [c for c in wide.columns if c != "deputado_id"]
    renamed = wide.select("deputado_id", *[F.col(f"`{c}`").alias(f"f{i}") for i, c in enumerate(feats)])
    vec = VectorAssembler(inputCols=[f"f{i}" for i in range(len(feats))], outputCol="features").transform(renamed)
    n = vec.limit(k + 1).count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    centers = vec.sparkSession.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())], "cluster int, center array<double>")
    assigned = model.transform(vec).select("deputado_id", F.col("cluster").cast("int"),
                                           vector_to_array("features").alias("x"))
    joined = assigned.join(broadcast_if_small(centers), "cluster")
    sq = F.aggregate(F.zip_with("x", "center", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)
    dist = joined.select("deputado_id", "cluster", F.sqrt(sq).alias("distancia"))
    w = Window.partitionBy("cluster")
    stats = dist.withColumn("_m", F.avg("distancia").over(w)).withColumn("_s", F.stddev_pop("distancia").over(w))
    return stats.select(
        "deputado_id", "cluster", "distancia",
        (F.col("distancia") > F.col("_m") + 2 * F.coalesce(F.col("_s"), F.lit(0.0))).alias("incomum"),
    )
