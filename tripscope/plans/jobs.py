"""One function per published query: ``(spark, root) -> DataFrame``.

``root`` is the folder holding the input tables. Every function reads the whole tables
and returns a lazy DataFrame unless its job is to write (segmentation table, exports,
clean log); those write under the session's checkpoint folder and return what they read
back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType, _parse_datatype_string

from tripscope.config import DEFAULT
from tripscope.operators import customers, reservations, segments, sessions, trips
from tripscope.operators.features import FAMILIES
from tripscope.operators.profiles import NUMERIC_FEATURES
from tripscope.plans.segmentation import Segmentation
from tripscope.session import output_path, scratch_path, tune_session
from tripscope.sources import export
from tripscope.sources.schemas import SESSIONS
from tripscope.sources.tables import load_tables, read_table
from tripscope.streaming.buckets import BucketedTable


def _seg(spark: SparkSession, root: str) -> Segmentation:
    """The segmentation stages. Nothing is written: each reader of the log prunes its own columns."""
    return Segmentation.from_path(spark, root)


def segments_schema() -> StructType:
    return _parse_datatype_string(segments.SEGMENTS_DDL)


# --- the segmentation table -------------------------------------------------------


def publish_segmentation(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Compute the segmentation table, write it to ``path`` (replacing the previous run)
    with the run's as_of and cohort start recorded, and return it as read back."""
    seg = _seg(spark, root)
    export.write_table(seg.customer_segments, path)
    export.record_run(spark, path, as_of=seg.cfg.as_of, cohort_start=seg.cfg.cohort_start)
    return export.read_table(spark, path, segments_schema())


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: one row per active adult customer, 52 features, 3 labels, 5 scores,
    written as the segmentation table under the checkpoint folder and read back."""
    return publish_segmentation(spark, root, output_path(spark, "customer_segments"))


def feature_export(spark: SparkSession, root: str) -> DataFrame:
    """Save the segmentation table to a folder, replacing any earlier export, and read it
    back with its declared schema, failing when the row count differs."""
    table = customer_segments(spark, root)
    folder = output_path(spark, "feature_export")
    export.export_and_verify(
        spark, table, f"{folder}/csv", segments_schema(), "csv", segments.TWO_PLACE_COLUMNS
    )
    return export.export_and_verify(spark, table, f"{folder}/parquet", segments_schema())


def customer_features(spark: SparkSession, root: str) -> DataFrame:
    return _seg(spark, root).customer_features


def _family(name: str):
    def query(spark: SparkSession, root: str) -> DataFrame:
        return _seg(spark, root).customer_features.select("user_id", *FAMILIES[name])

    query.__name__ = name
    query.__doc__ = f"The {name.replace('_', ' ')} columns of the feature table, per active customer."
    return query


booking_lead_time = _family("booking_lead_time")
engagement_totals = _family("engagement_totals")
trip_counts = _family("trip_counts")
discount_usage = _family("discount_usage")
booking_counts = _family("booking_counts")
flight_spend = _family("flight_spend")
hotel_spend = _family("hotel_spend")
stay_profile = _family("stay_profile")
travel_diversity = _family("travel_diversity")
seats_and_bags = _family("seats_and_bags")
distance_flown = _family("distance_flown")


def travel_diversity_approx(spark: SparkSession, root: str) -> DataFrame:
    """Distinct counts from HyperLogLog sketches, for very large histories."""
    return _seg(spark, root).features(approximate_distinct=True).select("user_id", *FAMILIES["travel_diversity"])


def active_users(spark: SparkSession, root: str) -> DataFrame:
    return _seg(spark, root).active_users


def _segment_column(*columns: str):
    def query(spark: SparkSession, root: str) -> DataFrame:
        return _seg(spark, root).customer_segments.select("user_id", *columns)

    return query


booker_segment = _segment_column("booking_rate_per_session_segmentation")
budget_segment = _segment_column("budget_segmentation")
flyer_segment = _segment_column("flyer_segmentation")
customer_value = _segment_column("customer_value")
spend_per_km = _segment_column("ads_per_km")
discount_flight_proportion = _segment_column("discount_flight_proportion")
bargain_hunter_index = _segment_column("bargain_hunter_index")
avg_session_duration = _segment_column("avg_session_dur_min")


# --- session-level steps ------------------------------------------------------------


def sessions_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Read the raw log with its declared schema, write the clean one-row-per-session log
    under the checkpoint folder and return it as read back."""
    raw = read_table(spark, root, "sessions")
    path = output_path(spark, "sessions_clean")
    export.write_table(sessions.deduplicate_sessions(raw), path)
    return export.read_table(spark, path, SESSIONS)


def cohort_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.cohort_sessions(_seg(spark, root).clean_sessions, DEFAULT.cohort_start)


def exclude_sessions(spark: SparkSession, root: str) -> DataFrame:
    seg = _seg(spark, root)
    return sessions.exclude_sessions(seg.clean_sessions, seg.tables.session_exclusions).select(
        *sessions.SESSION_COLUMNS
    )


def cancelled_trips(spark: SparkSession, root: str) -> DataFrame:
    return sessions.cancelled_trips(_seg(spark, root).clean_sessions)


def mark_cancellations(spark: SparkSession, root: str) -> DataFrame:
    return _seg(spark, root).marked_sessions.select("session_id", "trip_id", "trip_cancelled", "weight")


def discount_flags(spark: SparkSession, root: str) -> DataFrame:
    return sessions.discount_flags(_seg(spark, root).marked_sessions)


def session_minutes(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_minutes(_seg(spark, root).clean_sessions)


def sessions_with_users(spark: SparkSession, root: str) -> DataFrame:
    seg = _seg(spark, root)
    return sessions.sessions_with_users(seg.counted_sessions, seg.tables.users)


# --- customers ----------------------------------------------------------------------


def _users(spark: SparkSession, root: str) -> DataFrame:
    tune_session(spark)
    return load_tables(spark, root).users


def encode_demographics(spark: SparkSession, root: str) -> DataFrame:
    return customers.encode_demographics(_users(spark, root))


def household_flags(spark: SparkSession, root: str) -> DataFrame:
    return customers.household_flags(_users(spark, root))


def tenure_months(spark: SparkSession, root: str) -> DataFrame:
    return customers.tenure_months(_users(spark, root), DEFAULT.as_of)


def customer_age(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_age(_users(spark, root), DEFAULT.as_of)


def age_bands(spark: SparkSession, root: str) -> DataFrame:
    return customers.age_bands(_users(spark, root), DEFAULT.as_of)


def adult_customers(spark: SparkSession, root: str) -> DataFrame:
    return customers.adult_customers(_users(spark, root), DEFAULT.as_of, DEFAULT.min_age)


# --- trips and bookings -------------------------------------------------------------


def user_trips(spark: SparkSession, root: str) -> DataFrame:
    return trips.user_trips_table(_seg(spark, root).trip_parts.all_rows())


def reservations_table(spark: SparkSession, root: str) -> DataFrame:
    """The reservations table, one row per booked trip, written and read back."""
    table = reservations.reservations_table(_seg(spark, root).reservations)
    path = output_path(spark, "reservations")
    export.write_table(table, path)
    return export.read_table(spark, path, table.schema)


def hotel_brand_city(spark: SparkSession, root: str) -> DataFrame:
    return reservations.hotel_brand_city(_seg(spark, root).tables.hotels)


def repair_nights(spark: SparkSession, root: str) -> DataFrame:
    t = _seg(spark, root).tables
    return reservations.repair_nights(t.hotels, t.flights)


def trips_with_reservations(spark: SparkSession, root: str) -> DataFrame:
    return trips.trips_with_reservations_table(_seg(spark, root).trip_rows)


def _all_homes(seg: Segmentation) -> DataFrame:
    return seg.tables.users.select("user_id", "home_city", "home_airport_lat", "home_airport_lon")


def trip_prices(spark: SparkSession, root: str) -> DataFrame:
    seg = _seg(spark, root)
    return trips.trip_prices_table(trips.trip_measures(seg.trip_rows, _all_homes(seg), how="left"))


def trip_routes(spark: SparkSession, root: str) -> DataFrame:
    seg = _seg(spark, root)
    return trips.trip_routes_table(trips.trip_measures(seg.trip_rows, _all_homes(seg), how="left"))


def trip_distance_cosine(spark: SparkSession, root: str) -> DataFrame:
    seg = _seg(spark, root)
    return trips.trip_distance_table(trips.trip_measures(seg.trip_rows, _all_homes(seg)), "cosine")


def trip_distance_haversine(spark: SparkSession, root: str) -> DataFrame:
    seg = _seg(spark, root)
    return trips.trip_distance_table(trips.trip_measures(seg.trip_rows, _all_homes(seg)), "haversine")


# --- data quality -----------------------------------------------------------------------


def input_quality_report(spark: SparkSession, root: str) -> DataFrame:
    from tripscope.operators import quality

    tune_session(spark)
    return quality.input_quality_report(load_tables(spark, root), DEFAULT.as_of)


def unmatched_trips(spark: SparkSession, root: str) -> DataFrame:
    from tripscope.operators import quality

    tune_session(spark)
    t = load_tables(spark, root)
    return quality.unmatched_trips(t.sessions, t.flights, t.hotels)


def click_outlier_sessions(spark: SparkSession, root: str) -> DataFrame:
    from tripscope.operators import quality

    seg = _seg(spark, root)
    cohort = sessions.cohort_sessions(seg.clean_sessions, seg.cfg.cohort_start)
    return quality.click_outlier_sessions(cohort, seg.tables.session_exclusions)


# --- dashboard tables and exploration ---------------------------------------------------


def segment_crosstab(spark: SparkSession, root: str) -> DataFrame:
    from tripscope.operators import profiles

    return profiles.segment_crosstab(customer_segments(spark, root))


def rule_segment_profiles(spark: SparkSession, root: str) -> DataFrame:
    from tripscope.operators import profiles

    return profiles.rule_segment_profiles(customer_segments(spark, root))


def segment_spend_share(spark: SparkSession, root: str) -> DataFrame:
    """Each rule label's share of customers, trips and net flight and hotel spend."""
    from tripscope.operators import profiles

    return profiles.segment_spend_share(customer_segments(spark, root))


def monthly_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, clicks, minutes, bookings and cancellations per active customer and
    calendar month, for seasonal profiles of the segments."""
    seg = _seg(spark, root)
    return sessions.monthly_engagement(seg.counted_sessions, seg.active_users)


def _write_snapshots(
    spark: SparkSession, root: str, columns: list[str], dates: tuple[dt.date, ...] = DEFAULT.snapshot_dates, whole: bool = False
) -> DataFrame:
    """The given columns of the segmentation table as it stood on each snapshot date, with the date as as_of.

    With ``whole``, the table over the whole log is added with as_of NULL, unless it is the last snapshot.
    """
    path = scratch_path(spark, "snapshots")
    schema = _seg(spark, root).write_snapshots(path, dates, columns, whole)
    return spark.read.schema(StructType([*schema, StructField("as_of", DateType())])).parquet(path)


def segment_migration(spark: SparkSession, root: str) -> DataFrame:
    """Customers moving between labels from one snapshot date to the next."""
    from tripscope.operators import movement

    return movement.segment_migration(_write_snapshots(spark, root, segments.LABEL_COLUMNS), DEFAULT.snapshot_dates)


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each feature's distribution moves from one snapshot date to the next, to tell
    when the saved segmentation model needs refitting."""
    from tripscope.operators import explore

    return explore.feature_drift(_write_snapshots(spark, root, NUMERIC_FEATURES), DEFAULT.snapshot_dates)


def discount_response(spark: SparkSession, root: str) -> DataFrame:
    """How often visits with and without an offered discount end in a booking, per rule label."""
    from tripscope.operators import movement

    seg = _seg(spark, root)
    return movement.discount_response(seg.clean_sessions, seg.counted_sessions, seg.customer_segments)


def segment_destinations(spark: SparkSession, root: str) -> DataFrame:
    """Where the customers of each rule label travel, compared with all customers."""
    from tripscope.operators import movement

    seg = _seg(spark, root)
    return movement.segment_destinations(seg.trip_rows, seg.customer_segments)


def destination_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Up to five destinations for each active customer that they haven't travelled to, for personal offers."""
    from tripscope.operators import movement, recommendations

    seg = _seg(spark, root)
    visited = movement.travelled(seg.trip_rows).where("destination != ''")
    return recommendations.destination_recommendations(visited.join(seg.active_users, "user_id", "left_semi"), DEFAULT.recommended)


def booking_journeys(spark: SparkSession, root: str) -> DataFrame:
    """The browsing that led up to each booking, with its effort and the discounts offered."""
    from tripscope.operators import bookings

    seg = _seg(spark, root)
    return bookings.booking_journeys(seg.clean_sessions, seg.tables.session_exclusions)


def rebooking_curve(spark: SparkSession, root: str) -> DataFrame:
    """How soon the customers of each rule label book again, to time follow-up offers."""
    from tripscope.operators import bookings

    seg = _seg(spark, root)
    return bookings.rebooking_curve(seg.clean_sessions, seg.customer_segments.select("user_id", *segments.LABEL_COLUMNS))


def booking_forecast(spark: SparkSession, root: str) -> DataFrame:
    """How likely each active customer was to book in the month after the forecast date, and whether they did.

    The odds are learned from the customers a month earlier and their bookings in that month.
    """
    from tripscope.operators import bookings, clustering, forecast

    learn, apply, end = DEFAULT.forecast_dates
    snapshots = _write_snapshots(spark, root, NUMERIC_FEATURES, (learn, apply))
    day = F.to_date("session_start")
    booked = bookings.booking_sessions(_seg(spark, root).clean_sessions).where((day >= F.lit(learn)) & (day < F.lit(end)))
    bookers = booked.select("user_id", F.when(day < F.lit(apply), F.lit(learn)).otherwise(F.lit(apply)).alias("as_of")).distinct().withColumn("booked", F.lit(True))
    scaler = clustering.fit_scaler(snapshots.where(F.col("as_of") == F.lit(learn)), NUMERIC_FEATURES)

    def known(date: dt.date) -> DataFrame:
        rows = clustering.standardise(snapshots.where(F.col("as_of") == F.lit(date)), scaler)
        return rows.join(bookers.where(F.col("as_of") == F.lit(date)), "user_id", "left").select("user_id", "features", F.coalesce("booked", F.lit(False)).alias("booked"))

    odds = forecast.fit_booking_odds(known(learn).checkpoint(eager=True), DEFAULT.forecast_penalty)
    return known(apply).select("user_id", odds.probability(F.col("features")).alias("probability"), "booked")


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    from tripscope.operators import profiles

    return profiles.category_counts(customer_segments(spark, root))


def feature_summary(spark: SparkSession, root: str) -> DataFrame:
    from tripscope.operators import explore

    return explore.feature_summary(customer_segments(spark, root))


def feature_summary_approx(spark: SparkSession, root: str) -> DataFrame:
    from tripscope.operators import explore

    return explore.feature_summary(customer_segments(spark, root), approximate=True)


def feature_histograms(spark: SparkSession, root: str) -> DataFrame:
    from tripscope.operators import explore

    return explore.feature_histograms(customer_segments(spark, root), bins=DEFAULT.histogram_bins)


def feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    from tripscope.operators import explore

    return explore.feature_correlations(spark, customer_segments(spark, root))


# --- clustering ---------------------------------------------------------------------------


def _workflow(spark: SparkSession, root: str):
    from tripscope.plans.workflow import SegmentClustering

    return SegmentClustering(spark, customer_segments(spark, root))


def prepare_features(spark: SparkSession, root: str) -> DataFrame:
    return _workflow(spark, root).standardised


def pca_reduce(spark: SparkSession, root: str) -> DataFrame:
    return _workflow(spark, root).scores


def pca_loadings(spark: SparkSession, root: str) -> DataFrame:
    return _workflow(spark, root).loadings_table()


def pca_explained_variance(spark: SparkSession, root: str) -> DataFrame:
    return _workflow(spark, root).explained_variance_table()


def elbow_curve(spark: SparkSession, root: str) -> DataFrame:
    return _workflow(spark, root).elbow_table()


def silhouette_scores(spark: SparkSession, root: str) -> DataFrame:
    return _workflow(spark, root).silhouette_table()


def choose_k(spark: SparkSession, root: str) -> DataFrame:
    return _workflow(spark, root).choice_table()


def kmeans_segments(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every active customer; the fitted model is saved beside the result."""
    wf = _workflow(spark, root)
    wf.model().save(spark, output_path(spark, "segmentation_model"))
    return wf.clusters()


def kmeans_centroids(spark: SparkSession, root: str) -> DataFrame:
    return _workflow(spark, root).centroids_table()


def kmeans_assign(spark: SparkSession, root: str) -> DataFrame:
    """Score the customer table against the saved segmentation model and write the scores.

    The model is the one that ``kmeans_segments`` left in the output folder; only when
    there is none yet is one fitted and saved first.
    """
    from tripscope.operators.clustering import SegmentationModel

    model_path = output_path(spark, "segmentation_model")
    if export.has_table(spark, model_path):
        table = _seg(spark, root).customer_segments
    else:
        wf = _workflow(spark, root)
        wf.model().save(spark, model_path)
        table = wf.segments
    scored_path = output_path(spark, "segment_scores")
    export.write_table(SegmentationModel.load(spark, model_path).score(table), scored_path)
    return spark.read.schema("user_id bigint, cluster int, distance double").parquet(scored_path)


def cluster_projection_2d(spark: SparkSession, root: str) -> DataFrame:
    return _workflow(spark, root).projection_2d()


def segment_profiles(spark: SparkSession, root: str) -> DataFrame:
    from tripscope.operators import profiles

    wf = _workflow(spark, root)
    return profiles.segment_profiles(wf.segments.join(wf.clusters(), "user_id"))


def cluster_rule_crosstab(spark: SparkSession, root: str) -> DataFrame:
    from tripscope.operators import profiles

    wf = _workflow(spark, root)
    return profiles.cluster_rule_crosstab(wf.segments, wf.clusters())


def cluster_rules(spark: SparkSession, root: str) -> DataFrame:
    """The data-driven segments as at most 16 readable rules on the customer features, to explain and apply them without the model."""
    from tripscope.operators import clustering, rules

    wf = _workflow(spark, root)
    customers = clustering.impute(wf.segments, wf.scaler).join(wf.clusters(), "user_id").checkpoint(eager=True)
    return rules.cluster_rules(customers, wf.features, wf.best_k, wf.cfg.seed)


def segmentation_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The data-driven segments refitted at each snapshot date. A segment keeps its number from date to date.

    Each date's segments and fitted model stay in the output folder.
    """
    from tripscope.plans import refresh
    from tripscope.plans.workflow import SegmentClustering

    dates = DEFAULT.snapshot_dates
    snapshots = _write_snapshots(spark, root, NUMERIC_FEATURES, whole=True)
    on = {date: snapshots.where(F.col("as_of") == F.lit(date)) for date in dates}
    whole = snapshots.where(F.col("as_of").isNull())
    is_last = whole.isEmpty()
    run = SegmentClustering(spark, on[dates[-1]] if is_last else whole)
    folder = output_path(spark, "segmentation_refresh")
    for before, date in zip((None, *dates), dates):
        known = run if is_last and date == dates[-1] else None
        refresh.refresh_segments(spark, on[date], date, before, run.best_k, folder, run=known)
    return refresh.read_segments(spark, folder)


def cluster_stability(spark: SparkSession, root: str) -> DataFrame:
    """How far the data-driven segments depend on the k-means seed: one row per further
    seed with its cost and adjusted Rand index against the published assignment."""
    return _workflow(spark, root).stability_table()


def cluster_bootstrap_stability(spark: SparkSession, root: str) -> DataFrame:
    """How far the data-driven segments depend on who is in the data: one row per resample of
    the customers with its refitted centres and adjusted Rand index against the published assignment."""
    return _workflow(spark, root).bootstrap_table()


def segment_clustering(spark: SparkSession, root: str) -> DataFrame:
    """The whole workflow in one run: size, place in the 2-D projection and feature means of every
    chosen cluster beside the statistics of all customers, with the run's k, silhouette, cost and
    component count. The clustered customers stay in the output folder."""
    return _workflow(spark, root).report(output_path(spark, "clustered_customers"))


# --- streaming ------------------------------------------------------------------------------


STREAM_FILES = 1000  # log files per micro-batch


def _log_files(root: str) -> str:
    """The visit log as a path pattern, which a stream can read for a single file and for a folder alike."""
    return f"{root}/sessions.parque[t]"


def _stream_tables(spark: SparkSession, root: str):
    tune_session(spark)
    return load_tables(spark, root)


def sessions_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Stream the visit log into the clean one-row-per-session log and return it."""
    from tripscope.streaming import sessions_stream as st

    _stream_tables(spark, root)
    state = output_path(spark, "stream_dedup")
    st.run(spark, _log_files(root), state, st.dedup_handler(spark, state), glob=None, max_files=STREAM_FILES)
    return st.read_clean(spark, state)


def trip_status_stream(spark: SparkSession, root: str) -> DataFrame:
    from tripscope.streaming import sessions_stream as st

    _stream_tables(spark, root)
    state = output_path(spark, "stream_trips")
    st.run(spark, _log_files(root), state, st.trip_status_handler(spark, state), glob=None, max_files=STREAM_FILES)
    return BucketedTable(spark, f"{state}/{st.TRIP_STATUS}", "trip_id", st.TRIP_STATUS_SCHEMA).read()


def engagement_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    from tripscope.streaming import sessions_stream as st

    static = _stream_tables(spark, root)
    state = output_path(spark, "stream_engagement")
    st.run(spark, _log_files(root), state, st.engagement_handler(spark, state, static), glob=None, max_files=STREAM_FILES)
    return BucketedTable(spark, f"{state}/{st.ENGAGEMENT}", "user_id", st.ENGAGEMENT_SCHEMA).read()


def customer_segments_stream(spark: SparkSession, root: str) -> DataFrame:
    from tripscope.streaming import sessions_stream as st

    static = _stream_tables(spark, root)
    state = output_path(spark, "stream_segments")
    st.record_as_of(spark, state, DEFAULT.as_of)
    st.run(spark, _log_files(root), state, st.segments_handler(spark, state, static), glob=None, max_files=STREAM_FILES)
    return BucketedTable(spark, f"{state}/{st.SEGMENTS}", "user_id", segments.SEGMENTS_DDL).read()
