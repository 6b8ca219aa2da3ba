"""Repair streaming output for responses that arrived after their request's micro-batch.

The log cannot simply be reloaded, as it may contain rows the stream has not processed yet. Instead,
the stream records its ``arrivals``, and each stale (window, batch) pair is rebuilt from only those
rows. The batch name is preserved, so the stream can continue or replay its last batch unaffected.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from pingrid.execution import (
    prepare_lookup_table,
    stage,
    staging_scope,
    run_concurrently,
)
from pingrid.frames import collect_spans, aggregate_by
from pingrid.functions.time import Span, extent, merge_spans
from pingrid.operators import activity, enrichment, repair
from pingrid.operators.classification import classify_sessions
from pingrid.operators.repair import ARRIVAL_KEY, WINDOW_BATCH_KEY, RANGE_COLUMNS
from pingrid.operators.windows import assign_windows
from pingrid.plans.stages import Stages
from pingrid.sinks import Table


@dataclass(frozen=True)
class BatchRepair:
    """A repair plan for the (window, batch) pairs in ``parts``, which have late responses.

    ``gains`` counts late responses per window, and ``table`` is the stream's arrivals table. The
    recounted ``arrivals`` are staged, so the plan is only valid within the enclosing staging scope.
    """

    stages: Stages
    table: Table
    parts: DataFrame
    arrivals: DataFrame
    gains: dict[Span, int]
    has_searches: bool

    @classmethod
    def find(
        cls, stages: Stages, table: Table, span: Span | None = None
    ) -> "BatchRepair | None":
        """Find stale batches in windows overlapping ``span`` from ids and timestamps, or return None."""
        flow = stages.flow
        calendar = stages.warehouse.calendar
        table.recover()
        if not table.has_windows(span):
            return None
        stored_arrivals = assign_windows(table.read_windows(span), calendar)
        windows = aggregate_by(
            stored_arrivals, RANGE_COLUMNS, {"searched": "any(feed != 'request')"}
        )
        has_searches_by_window = dict(collect_spans(windows, "searched"))
        streamed_span = extent(list(has_searches_by_window))
        has_searches = any(has_searches_by_window.values())
        requests = flow.requests(streamed_span)
        sessions = flow.sessions(streamed_span) if has_searches else None
        current_arrivals = repair.recount_arrivals(
            stored_arrivals, requests, flow.responses_to(requests), sessions
        )
        recounted, _ = stage(current_arrivals)
        stale_batches = prepare_lookup_table(
            repair.find_stale_window_batches(recounted), "80 + octet_length(batch)"
        )
        gains = dict(
            collect_spans(
                aggregate_by(stale_batches, RANGE_COLUMNS, {"gained": "sum(gained)"}),
                "gained",
            )
        )
        if not gains:
            return None
        return cls(
            stages,
            table,
            stale_batches,
            recounted.join(stale_batches, WINDOW_BATCH_KEY, "semi"),
            gains,
            has_searches,
        )

    @property
    def ranges(self) -> list[Span]:
        """The affected windows, merged into contiguous ranges."""
        return merge_spans(self.gains)

    def reload(self) -> dict:
        """Overwrite the stale batches' hits, rejects and unresolved rows, and return a summary."""
        for span in self.ranges:
            self._reload(span)
        return {
            "late_responses": sum(self.gains.values()),
            "ranges": list(map(str, self.ranges)),
        }

    def mark_done(self) -> None:
        """Persist the updated response counts. Until then, ``find`` returns the same batches."""
        for span in self.ranges:
            self.table.replace_batches(self.arrivals, self.parts, span)

    def classified(self, span: Span) -> DataFrame:
        """Reclassify the stale batches' rows in ``span`` using current responses, and add ``batch``."""
        flow = self.stages.flow
        batch_lookup = self.arrivals.filter(span.holds("created_at")).select(
            *ARRIVAL_KEY, "batch"
        )
        requests, _ = stage(flow.requests(span).join(batch_lookup, ARRIVAL_KEY, "semi"))
        classified = flow.classified_increment(requests)
        if self.has_searches:
            searches = flow.sessions(span).join(batch_lookup, ARRIVAL_KEY, "semi")
            classified = activity.union_activity(
                classified, classify_sessions(searches)
            )
        return classified.join(batch_lookup, ARRIVAL_KEY)

    @staging_scope()
    def _reload(self, span: Span) -> None:
        stages = self.stages
        classified = self.classified(span)
        enriched = enrichment.enrich_activity(
            classified, stages.flow.atlas, also=["batch"]
        )
        staged, _ = stages.stage_activity(enriched)
        outputs = stages.outputs_of(staged, "batch").items()
        writes = (
            partial(table.replace_batches, df, self.parts, span)
            for table, df in outputs
        )
        run_concurrently(stages.warehouse.spark, *writes)
