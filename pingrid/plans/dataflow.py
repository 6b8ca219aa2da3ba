"""Build the DataFrames that transform source tables into enriched rows, without writing outputs."""

from collections.abc import Callable
from functools import partial
from threading import Lock
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from pingrid import schemas
from pingrid.execution import repartition_if_small, stage, run_concurrently
from pingrid.frames import conform_to_schema, create_literal_df
from pingrid.functions.time import Calendar, Span, split_span, from_micros
from pingrid.operators import activity, enrichment
from pingrid.operators.classification import classify_requests, classify_sessions
from pingrid.operators.containment import BoundaryGrid, GridConfig
from pingrid.operators.enrichment import FALLBACK_METRES, Atlas
from pingrid.operators.extraction import extract_text_points
from pingrid.operators.narrowing import prefilter_by_keys
from pingrid.operators.pieces import split_into_bounded_ranges
from pingrid.sinks.response_index import ResponseIndex
from pingrid.sources import Inputs
from pingrid.sources.inputs import EVENT_TIME_COLUMNS

# Default rows per chunk when a log is read by time range. A source can override this.
MAX_CHUNK_ROWS = {
    "request_logs": 500_000,
    "session_activities": 500_000,
    "submissions": 5_000,
}

Prepared = TypeVar("Prepared", BoundaryGrid, Atlas)


class Dataflow:
    """Transformations over one event-time span, or all time. Boundary data is built once and cached.

    With a ``response_index``, a span's responses are looked up without scanning unrelated files.
    If the request and response logs share a database, the lookup is pushed down to it.
    """

    def __init__(
        self,
        inputs: Inputs,
        fallback_m: float = FALLBACK_METRES,
        grid_config: GridConfig = GridConfig(),
        calendar: Calendar = Calendar(),
        response_index: ResponseIndex | None = None,
    ) -> None:
        self.inputs = inputs
        self.fallback_m = fallback_m
        self._gridding = grid_config
        self._calendar = calendar
        self._response_index = response_index
        self._built: dict[Callable, BoundaryGrid | Atlas] = {}
        self._preparing = Lock()

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Dataflow":
        """Create a dataflow from a directory that contains each source as ``<name>.parquet``."""
        return cls(Inputs.from_folder(spark, data_dir))

    @property
    def grid(self) -> BoundaryGrid:
        """The current boundary grid, for lookups that need area ids but not names."""
        return self._prepared(enrichment.current_grid)

    @property
    def atlas(self) -> Atlas:
        """The current boundaries with their pincodes, districts and states."""
        return self._prepared(Atlas.build)

    def map_tables(self) -> list[DataFrame]:
        """Return the admin area and geometry tables."""
        return self.inputs.open("admin_areas", "area_geoms")

    def _prepared(
        self, build: Callable[[DataFrame, DataFrame, GridConfig], Prepared]
    ) -> Prepared:
        with self._preparing:
            if build not in self._built:
                self._built[build] = build(*self.map_tables(), self._gridding)
            return self._built[build]

    def _selected(
        self, name: str, span: Span | None, scan: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``scan`` to a span of a log, reading as little data as the source allows.

        Remote logs are read in two passes. The first fetches only the timestamps of matching rows,
        in equal-duration ranges. These determine ranges with balanced row counts, which the second
        pass uses to fetch the full rows once.
        """
        inputs = self.inputs
        source = self.inputs.source(name)
        if not (span and (num_reads := source.parallel_reads)):
            return scan(inputs.around(name, span))
        bounds = (
            span.start + (span.end - span.start) * i / num_reads
            for i in range(num_reads)
        )
        probe_df = scan(inputs.in_ranges(name, split_span(span, bounds)))
        chunks = self._pieces(
            probe_df,
            EVENT_TIME_COLUMNS[name],
            span,
            source.piece_rows or MAX_CHUNK_ROWS[name],
        )
        return stage(scan(inputs.in_ranges(name, chunks)))[0]

    def _pieces(
        self, df: DataFrame, time: str, span: Span, chunk_rows: int
    ) -> list[Span]:
        ranges = split_into_bounded_ranges(df, time, chunk_rows, self._calendar)
        starts = ranges.selectExpr("unix_micros(range_start)").collect()
        return split_span(span, (from_micros(start) for (start,) in starts))

    def requests(self, span: Span | None = None) -> DataFrame:
        """Return the requests to the configured endpoints."""
        scan = partial(
            activity.scan_requests, endpoints=self.inputs["api_types"], span=span
        )
        return self._selected("request_logs", span, scan)

    def sessions(self, span: Span | None = None) -> DataFrame:
        """Return the store searches that have coordinates."""
        scan = partial(
            activity.scan_sessions, endpoints=self.inputs["api_types"], span=span
        )
        return self._selected("session_activities", span, scan)

    def _fetched_responses(self, requests: DataFrame) -> DataFrame:
        """Fetch and stage responses for the time range of ``requests``, joining in the database.

        Reads are split into ranges with balanced request counts. An id that appears in several
        ranges is queried only in the first, so responses are fetched once and need no deduplication.
        """
        spark = self.inputs.spark
        source = self.inputs.source("response_logs")
        chunk_rows = source.piece_rows or MAX_CHUNK_ROWS["request_logs"]
        ts_expr = "unix_micros(created_at)"
        min_ts, max_ts = requests.selectExpr(
            f"min({ts_expr})", f"max({ts_expr})"
        ).first()
        if min_ts is None:
            return stage(create_literal_df(spark, [], schemas.RESPONSES))[0]
        span = Span(from_micros(min_ts), from_micros(max_ts + 1))
        key_queries = self.inputs.source("request_logs").keys_by_range(
            "requestid",
            "created_at",
            self._pieces(requests, "created_at", span, chunk_rows),
            api_type=activity.collect_endpoint_names(
                self.inputs["api_types"], "request"
            ),
        )
        return stage(
            source.read_keys(spark, schemas.RESPONSES, "requestid", key_queries)
        )[0]

    def _response_log(self, requests: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the current candidate responses for ``requests`` and their index, if any."""
        index = self._response_index
        source = self.inputs.source("response_logs")
        if index and source.is_plain_files:
            return index.extend(self.inputs), index.entries.read()
        if source.shares_database(self.inputs.source("request_logs")):
            return self._fetched_responses(requests), None
        return self.inputs.latest("response_logs"), None

    def responses_to(self, requests: DataFrame) -> DataFrame:
        """Return all responses to ``requests``, regardless of time. May include false positives."""
        responses, index = self._response_log(requests)
        return prefilter_by_keys(
            responses, requests, ["requestid"], "created_at", index
        )

    def classified_increment(self, requests: DataFrame) -> DataFrame:
        """Classify a small incremental batch of requests using the responses available so far."""
        responses, index = self._response_log(requests)
        return classify_requests(requests, responses, incremental=True, index=index)

    def classified(self, span: Span | None = None) -> DataFrame:
        """Return requests (one row per response) and searches with their point and disposition."""

        def build_classified_requests() -> DataFrame:
            if span:
                return self.classified_increment(self.requests(span))
            return classify_requests(self.requests(), self.inputs["response_logs"])

        feeds = run_concurrently(
            self.inputs.spark,
            build_classified_requests,
            lambda: classify_sessions(self.sessions(span)),
        )
        return activity.union_activity(*feeds)

    def enriched_at(self, timestamps: DataFrame, span: Span) -> DataFrame:
        """Return the span's ``enriched_activity`` rows with ``created_at`` in ``timestamps``."""

        def filter_by_timestamps(df: DataFrame) -> DataFrame:
            return stage(df.join(timestamps, "created_at", "semi"))[0]

        requests, sessions, atlas = run_concurrently(
            self.inputs.spark,
            lambda: self.classified_increment(
                filter_by_timestamps(self.requests(span))
            ),
            lambda: classify_sessions(filter_by_timestamps(self.sessions(span))),
            lambda: self.atlas,
        )
        return enrichment.enrich_activity(
            activity.union_activity(requests, sessions), atlas
        )

    def enriched_activity(self, span: Span | None = None) -> DataFrame:
        """Geo-enrich the classified rows. Hits and rejects are derived from the result."""
        df, atlas = run_concurrently(
            self.inputs.spark, lambda: self.classified(span), lambda: self.atlas
        )
        return enrichment.enrich_activity(df, atlas)

    def submissions(self, span: Span | None = None) -> DataFrame:
        """Return the submissions with a non-null timestamp."""
        scan = partial(activity.in_span, time="server_created_at", span=span)
        return self._selected("submissions", span, scan)

    def submission_points(self, span: Span | None = None) -> DataFrame:
        """Return the submissions with a non-null timestamp and valid coordinates."""
        return extract_text_points(repartition_if_small(self.submissions(span)))

    def located_submissions(self, span: Span | None = None) -> DataFrame:
        """Reverse geocode submission points to their containing or nearest area."""
        points = self.submission_points(span)
        return enrichment.locate_submissions(points, self.atlas, self.fallback_m)

    def stored_hits(self) -> DataFrame:
        """Return previously loaded hits. The timestamp is null if they predate that column."""
        return conform_to_schema(self.inputs["stored_hits"], schemas.HITS)

    def stored_submissions(self) -> DataFrame:
        """Return previously loaded submissions, or an empty DataFrame if the table is missing."""
        stored = self.inputs.if_present("stored_submissions")
        if stored is None:
            return create_literal_df(self.inputs.spark, [], schemas.LOCATED_SUBMISSIONS)
        return conform_to_schema(stored, schemas.LOCATED_SUBMISSIONS)
