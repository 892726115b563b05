"""Jobs on the fixed-point labelling: scores, profiles, names and segment reports.

The fixed-point labelling gives every person the nearest of four fixed
points in scaled RFM space.  It is reproducible, so the cluster scores and
every segment report can be checked on it; the same report operators run
unchanged on the clusters of a K-Means fit (see ``plans.clustering``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import clustering, reports, segments
from cartlens.operators import rfm as rfm_ops
from cartlens.plans.rfm import customer_rfm
from cartlens.sources.writers import write_csv

# Second labelling for the agreement check: the fixed points with the second moved to the origin.
ALTERNATIVE_POINTS = (
    (-0.5, 1.0, 1.0),
    (0.0, 0.0, 0.0),
    (1.5, -0.5, -0.5),
    (-0.3, -1.0, -1.0),
)
CUSTOMER_SEGMENT_COLUMNS = (
    "customer_unique_id",
    "recency",
    "frequency",
    "monetary",
    "frequency_capped",
    "frequency_log",
    "monetary_log",
    "cluster",
    "segment",
)


def labelled_people(spark: SparkSession, folder: str) -> DataFrame:
    """RFM rows with features and the fixed-point cluster, checkpointed."""
    rfm = customer_rfm(spark, folder)
    model = rfm_ops.fit_scaling(rfm)
    people = rfm_ops.people_features(rfm, model)
    return clustering.assign(people, clustering.FIXED_POINTS).checkpoint(eager=True)


def segmented_people(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(people with cluster and segment, cluster-to-segment names)."""
    people = labelled_people(spark, folder)
    names = segments.label_segments(people)
    return people.join(F.broadcast(names), "cluster", "left"), names


def stored_profile(people: DataFrame, names: DataFrame) -> DataFrame:
    return segments.cluster_profile(people, names)


def assign_fixed_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Each person with the id of the nearest fixed point."""
    return labelled_people(spark, folder).select("customer_unique_id", "cluster")


def inertia_fixed_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Within-cluster sum of squares of the fixed-point labelling."""
    return clustering.inertia(labelled_people(spark, folder))


def silhouette_fixed_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Silhouette of the fixed-point labelling over all people."""
    return clustering.silhouette(labelled_people(spark, folder), "customer_unique_id")


def calinski_harabasz_fixed_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Calinski-Harabasz score of the fixed-point labelling."""
    return clustering.calinski_harabasz(labelled_people(spark, folder))


def davies_bouldin_fixed_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Davies-Bouldin score of the fixed-point labelling."""
    return clustering.davies_bouldin(labelled_people(spark, folder))


def rand_index_labellings(spark: SparkSession, folder: str) -> DataFrame:
    """Adjusted Rand index between the fixed-point and an alternative labelling."""
    people = labelled_people(spark, folder).withColumn(
        "other", clustering.nearest(clustering.FEATURES, ALTERNATIVE_POINTS)
    )
    return clustering.adjusted_rand_index(people, "cluster", "other")


def cluster_profile_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Per fixed-point cluster: size, share, means, medians, segment; written as CSV."""
    people = labelled_people(spark, folder)
    profile = stored_profile(people, segments.label_segments(people)).checkpoint(eager=True)
    write_csv(profile, "cluster_profile")
    return profile


def segment_labels_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Segment name of each fixed-point cluster; customer segments written."""
    people, names = segmented_people(spark, folder)
    as_double = {"recency", "frequency", "monetary"}
    rows = people.select(*[F.col(c).cast("double").alias(c) if c in as_double else F.col(c) for c in CUSTOMER_SEGMENT_COLUMNS])
    write_csv(rows, "customer_segments", single_file=False)
    return names


def validate_segment_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Check the four names; fails the run unless they are right."""
    people, _ = segmented_people(spark, folder)
    report = segments.validate_segment_labels(people).checkpoint(eager=True)
    write_csv(segments.segment_clusters(people), "segment_clusters")
    segments.require(report, "segment naming")
    return report


def validate_segment_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Required columns and segments of the segmented people and profile."""
    people, names = segmented_people(spark, folder)
    report = segments.validate_segment_inputs(people, stored_profile(people, names)).checkpoint(eager=True)
    segments.require(report, "segment inputs")
    return report


def check_cluster_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every cluster carries exactly one segment name; fails otherwise."""
    people, _ = segmented_people(spark, folder)
    checks = segments.check_cluster_labels(people).checkpoint(eager=True)
    segments.require_consistent(checks)
    return checks


def segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile recomputed per segment from the segmented people."""
    return segments.segment_profile(segmented_people(spark, folder)[0])


def reconcile_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Stored cluster profile beside the per-segment profile; fails on a mismatch."""
    people, names = segmented_people(spark, folder)
    stored = stored_profile(people, names).checkpoint(eager=True)
    matched = segments.reconcile_profiles(stored, segments.segment_profile(people)).checkpoint(eager=True)
    segments.require_reconciled(stored, matched)
    return matched


def segment_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per segment; written as segment_revenue_analysis."""
    revenue = segments.segment_revenue(segmented_people(spark, folder)[0]).checkpoint(eager=True)
    write_csv(revenue, "segment_revenue_analysis")
    return revenue


def strategy_for(people: DataFrame, stored: DataFrame, playbook: DataFrame | None = None) -> DataFrame:
    """The strategy table after the input, label and profile checks; written."""
    segments.require(segments.validate_segment_inputs(people, stored), "segment inputs")
    segments.require_consistent(segments.check_cluster_labels(people))
    profile = segments.segment_profile(people).checkpoint(eager=True)
    segments.require_reconciled(stored, segments.reconcile_profiles(stored, profile))
    revenue = segments.segment_revenue(people)
    playbook = playbook if playbook is not None else reports.default_playbook(people.sparkSession)
    strategy = reports.segment_strategy(profile, revenue, playbook).checkpoint(eager=True)
    write_csv(strategy, "rfm_segment_strategy")
    write_csv(reports.segment_recommendations(strategy), "rfm_business_recommendations")
    return strategy


def _strategy(spark: SparkSession, folder: str) -> DataFrame:
    people, names = segmented_people(spark, folder)
    return strategy_for(people, stored_profile(people, names).checkpoint(eager=True))


def segment_strategy(spark: SparkSession, folder: str) -> DataFrame:
    """Fourteen-column strategy table per segment."""
    return _strategy(spark, folder)


def segment_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Playbook per segment in priority display order."""
    return reports.segment_recommendations(_strategy(spark, folder))


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Four headline leaders among segments."""
    return reports.executive_summary(_strategy(spark, folder))


def segment_chart_data(spark: SparkSession, folder: str) -> DataFrame:
    """Data of the segment bar charts."""
    people, names = segmented_people(spark, folder)
    return reports.segment_chart_data(stored_profile(people, names), segments.segment_revenue(people))


def scatter_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-size random sample of segmented people for the scatter plots."""
    return reports.scatter_sample(segmented_people(spark, folder)[0], 15000, 42)


def segment_visual_report(spark: SparkSession, folder: str) -> DataFrame:
    """Business summary behind the charts; summary, revenue, chart and scatter data written."""
    people, names = segmented_people(spark, folder)
    profile = stored_profile(people, names).checkpoint(eager=True)
    revenue = segments.segment_revenue(people).checkpoint(eager=True)
    summary = reports.segment_visual_report(profile, revenue).checkpoint(eager=True)
    write_csv(summary, "rfm_business_summary")
    write_csv(revenue, "segment_revenue_analysis")
    write_csv(reports.segment_chart_data(profile, revenue), "segment_chart_data")
    write_csv(reports.scatter_sample(people, 15000, 42), "scatter_sample")
    return summary


def segment_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard cards of the segmentation."""
    return segments.segment_kpis(segmented_people(spark, folder)[0])
