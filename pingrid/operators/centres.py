"""Find demand centres by clustering hit locations with k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from pingrid.execution import settle
from pingrid.frames import aggregate_by

Centre = tuple[float, float]


def _compute_cluster_stats(points: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Return the hit count, weighted squared distance and farthest point per non-empty cluster."""
    candidates = ", ".join(
        f"""struct(pow(latitude - {latitude!r}D, 2) + pow(longitude - {longitude!r}D, 2) AS cost,
                   {centre_id} AS centre_id, {latitude!r}D AS latitude, {longitude!r}D AS longitude)"""
        for centre_id, (latitude, longitude) in enumerate(centres, start=1)
    )
    assignments = points.selectExpr(
        "hits",
        "struct(latitude, longitude) AS point",
        f"inline(array(array_min(array({candidates}))))",
    )
    aggregations = {
        "hit_count": "sum(hits)",
        "cost": "sum(hits * cost)",
        "farthest": "max(struct(cost, point))",
    }
    return aggregate_by(
        assignments, ["centre_id", "latitude", "longitude"], aggregations
    )


def _fit_centres(
    points: DataFrame, num_clusters: int, cell_degrees: float, seed: int
) -> list[Centre]:
    """Fit weighted k-means on the centroids of small grid cells to keep each iteration cheap."""
    cells = points.selectExpr(
        "*",
        f"floor(latitude / {cell_degrees}D) AS y",
        f"floor(longitude / {cell_degrees}D) AS x",
    )
    weighted_mean = (
        "array(sum(hits * latitude) / sum(hits), sum(hits * longitude) / sum(hits))"
    )
    centroids = aggregate_by(
        cells, ["y", "x"], {"weight": "double(sum(hits))", "mean": weighted_mean}
    )
    centroids, _ = settle(
        centroids.select("weight", array_to_vector("mean").alias("features"))
    )
    model = KMeans(k=num_clusters, weightCol="weight", seed=seed, tol=cell_degrees).fit(
        centroids
    )
    return [tuple(centre.tolist()) for centre in model.clusterCenters()]


def find_demand_centres(
    hits: DataFrame, num_clusters: int = 20, resolution: int = 1024, seed: int = 0
) -> DataFrame:
    """Cluster hits into ``num_clusters`` centres, numbered from south to north.

    The cost is squared distance in degrees. No cluster is empty: any that k-means leaves empty is
    reseeded at the farthest point of another cluster. With fewer distinct points than
    ``num_clusters``, each point becomes a centre.
    """
    points, metrics = settle(
        aggregate_by(hits, ["latitude", "longitude"], {"hits": "count(*)"}),
        points="count(*)",
        hits="coalesce(sum(hits), 0)",
        extent="greatest(max(latitude) - min(latitude), max(longitude) - min(longitude))",
    )
    if metrics["points"] <= num_clusters:
        centres = sorted(tuple(row) for row in points.drop("hits").collect()) or [
            (0.0, 0.0)
        ]
    else:
        centres = sorted(
            set(
                _fit_centres(points, num_clusters, metrics["extent"] / resolution, seed)
            )
        )
        while (
            len(clusters := _compute_cluster_stats(points, centres).collect())
            < num_clusters
        ):
            outliers = sorted((row.farthest for row in clusters), reverse=True)[
                : num_clusters - len(clusters)
            ]
            non_empty_centres = {(row.latitude, row.longitude) for row in clusters}
            centres = sorted(
                non_empty_centres | {tuple(outlier.point) for outlier in outliers}
            )
    return _compute_cluster_stats(points, centres).selectExpr(
        "* EXCEPT (farthest)", f"{metrics['hits']}L AS total_hits"
    )
