"""Pipeline stages used by the jobs. Each stage persists its output and is idempotent."""

import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import compress

from pyspark.sql import DataFrame

from pingrid import schemas
from pingrid.execution import settle, stage, staging_scope, run_concurrently
from pingrid.frames import collect_spans, conform_to_schema
from pingrid.functions.time import Span, extent, timestamp_literal
from pingrid.operators import enrichment, repair
from pingrid.operators.classification import DISPOSITION_COUNTS, IS_KEPT
from pingrid.operators.enrichment import IS_UNRESOLVED
from pingrid.operators.merging import count_changes, get_latest_per_key
from pingrid.operators.quality import COMPLETENESS_COUNTS, MATCH_COUNTS
from pingrid.operators.reports import monthly_report
from pingrid.operators.windows import find_expired_months
from pingrid.plans.dataflow import Dataflow
from pingrid.sinks import Batch, Table, Warehouse
from pingrid.sinks.merges import insert_missing
from pingrid.sinks.reports import Published

log = logging.getLogger(__name__)

# Maps each historical source to the target table it is imported into.
HISTORY_TABLES = {
    "stored_hits": "hits",
    "stored_submissions": "submissions",
    "run_ledger": "ledger",
}

MAX_ORPHAN_IDS = 10

_OUTCOME = f"""CASE WHEN NOT {IS_KEPT} THEN 'dropped'
                    WHEN {IS_UNRESOLVED} THEN 'unresolved' ELSE 'placed' END AS outcome"""


class Stages:
    """Loads dataflow output into a warehouse. Without a span, a stage covers all time."""

    def __init__(self, flow: Dataflow, warehouse: Warehouse) -> None:
        self.flow = flow
        self.warehouse = warehouse

    def import_history(
        self, sources: Sequence[str] = tuple(HISTORY_TABLES)
    ) -> list[str]:
        """Import the hits, submissions and ledger from a legacy system, each at most once.

        The legacy system may not have all three tables. Returns the sources that exist.
        """
        warehouse = self.warehouse

        def import_source(source: str) -> bool:
            df = self.flow.inputs.if_present(source)
            if df is None:
                log.warning("There is no %s to import", source)
            elif source not in warehouse.imports.entries():
                if table := warehouse.tables.get(HISTORY_TABLES[source]):
                    table.append(df, Batch(source))
                else:
                    warehouse.ledger.take_over(df)
                warehouse.imports.add([{"imported_at": datetime.now(UTC)}], source)
            return df is not None

        imports = (partial(import_source, source) for source in sources)
        return list(compress(sources, run_concurrently(warehouse.spark, *imports)))

    @staging_scope()
    def load_logs(self, windows: Sequence[Span] = (), *, mark: bool = True) -> Mapping:
        """Overwrite the hits, rejects and unresolved rows of consecutive windows in one pass.

        If ``mark`` is set, the load's response counts are then recorded for ``outgrown_marks``.
        Returns the counts of kept, dropped, complete, partial and unresolved rows, plus each
        window's maximum request id under ``last_ids``.
        """
        span = extent(windows)
        last_id_exprs = ", ".join(
            f"max(IF(feed = 'request' AND {window.holds('created_at')}, id, NULL))"
            for window in windows
        )
        staged, metrics = self.stage_activity(
            self.flow.enriched_activity(span),
            **DISPOSITION_COUNTS,
            **COMPLETENESS_COUNTS,
            last_ids=f"CAST(array({last_id_exprs}) AS array<bigint>)",
        )
        # Streaming micro-batches in this span are overwritten too, so exclude them from repair.
        self.warehouse.arrivals.clear(span)
        outputs = self.outputs_of(staged)
        writes = (partial(table.replace, df, span) for table, df in outputs.items())
        marks = repair.response_marks(staged, self.warehouse.calendar, span)
        (materialized_marks, _), *_ = run_concurrently(
            self.warehouse.spark, partial(settle, marks), *writes
        )
        self.warehouse.loaded_rows.replace(staged, span)
        if mark:
            self.warehouse.response_marks.add(materialized_marks)
        log.info("Loaded the logs of %s: %s", span or "all time", metrics)
        return metrics

    @staticmethod
    def stage_activity(
        enriched: DataFrame, **metric_exprs: str
    ) -> tuple[DataFrame, dict]:
        """Materialize enriched activity, partitioned by outcome, and return it with its metrics."""
        return stage(enriched.selectExpr("*", _OUTCOME), "outcome", **metric_exprs)

    def outputs_of(self, staged: DataFrame, *extra_cols: str) -> dict[Table, DataFrame]:
        """Split staged activity by target table, selecting its columns plus ``extra_cols``."""
        warehouse = self.warehouse
        dropped = staged.filter("outcome = 'dropped'")
        unresolved = staged.filter("outcome = 'unresolved'")
        return {
            warehouse.hits: enrichment.select_hits(
                staged.filter("outcome != 'dropped'"), also=extra_cols
            ),
            warehouse.rejects: enrichment.select_rejects(
                dropped, warehouse.calendar, also=extra_cols
            ),
            warehouse.unresolved_hits: enrichment.select_unresolved(
                unresolved, also=extra_cols
            ),
        }

    @staticmethod
    def stage_submissions(
        submissions: DataFrame, surveys: DataFrame, **metric_exprs: str
    ) -> tuple[DataFrame, DataFrame, dict]:
        """Materialize submissions joined to surveys. Returns (all rows, unresolved rows, metrics)."""
        enriched = enrichment.attach_surveys(submissions, surveys)
        flagged = enriched.selectExpr("*", f"{IS_UNRESOLVED} AS unresolved")
        staged, metrics = stage(flagged, "unresolved", **metric_exprs)
        unresolved = enrichment.select_unresolved(
            staged.filter("unresolved"), "server_created_at"
        )
        return staged, unresolved, metrics

    @staging_scope()
    def load_submissions(self, span: Span | None = None) -> Mapping:
        """Export the span's unresolved submissions, then insert all submissions not yet stored.

        The insert runs last, so a failure leaves the submissions table unchanged. Returns the
        total row count, counts by match type, and the number of rows with no matching survey.
        """
        warehouse = self.warehouse
        surveys = self.flow.inputs["surveys"]
        enriched, unresolved, metrics = self.stage_submissions(
            self.flow.located_submissions(span),
            surveys,
            submission_rows="count(*)",
            **MATCH_COUNTS,
            orphan_rows="count_if(NOT survey_matched)",
        )
        orphans = enriched.filter("NOT survey_matched").select("survey_id").dropna()
        orphan_sample, _ = run_concurrently(
            warehouse.spark,
            partial(orphans.orderBy("survey_id").take, MAX_ORPHAN_IDS),
            partial(warehouse.unresolved_submissions.replace, unresolved, span),
        )
        insert_missing(warehouse.submissions, enriched, span)
        metrics["orphan_survey_ids"] = [row.survey_id for row in orphan_sample]
        if metrics["orphan_rows"]:
            log.warning(
                "%(orphan_rows)d submissions lack a survey: %(orphan_survey_ids)s",
                metrics,
            )
        log.info("Loaded the submissions of %s: %s", span or "all time", metrics)
        return metrics

    def outgrown_marks(
        self, span: Span | None = None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return updated marks for the loaded ranges that overlap ``span`` and have late responses.

        Only ids and timestamps are read. Ranges that were never loaded have no mark and are skipped.
        Also returns the per-request response counts, staged for ``reload_changed``.
        """
        versions = self.warehouse.response_marks.read(with_entry=True)
        marks = get_latest_per_key(versions, repair.RANGE_COLUMNS, ["entry"]).drop(
            "entry"
        )
        if span:
            start = timestamp_literal(span.start)
            end = timestamp_literal(span.end)
            marks = marks.filter(f"window_start < {end} AND window_end > {start}")
        loaded_span = extent([window for (window,) in collect_spans(marks)])
        if not loaded_span:
            return marks.selectExpr("*", "0L AS gained"), None
        requests = self.flow.requests(loaded_span)
        response_counts, _ = stage(
            repair.count_responses(requests, self.flow.responses_to(requests))
        )
        return settle(repair.outgrown_marks(marks, response_counts))[0], response_counts

    @staging_scope()
    def reload_changed(self, span: Span, response_counts: DataFrame) -> None:
        """Incrementally reload a span, parsing and geocoding only the rows at affected timestamps.

        Changes are always computed against the last full load, so this is idempotent. Falls back
        to a full load if the span has streaming writes or no ``loaded_rows`` snapshot.
        """
        warehouse = self.warehouse
        if warehouse.arrivals.has_windows(
            span
        ) or not warehouse.loaded_rows.has_windows(span):
            self.load_logs([span], mark=False)
            return
        previous = warehouse.loaded_rows.read(span)
        current = response_counts.filter(span.holds("created_at"))
        timestamps = repair.find_changed_timestamps(
            previous, current, self.flow.sessions(span)
        )
        staged, _ = self.stage_activity(self.flow.enriched_at(timestamps, span))
        outputs = self.outputs_of(staged).items()
        writes = (
            partial(table.replace_times, df, timestamps, span) for table, df in outputs
        )
        run_concurrently(warehouse.spark, *writes)

    def refresh_reports(self, span: Span | None = None) -> Published:
        """Fully recompute and republish the reports for the months that overlap ``span``."""
        calendar = self.warehouse.calendar
        report = self._report(span and calendar.whole_months(span))
        return self.warehouse.reports.publish(report, span and calendar.months(span))

    def refresh_changed_reports(self, spans: Sequence[Span]) -> Published:
        """Like ``refresh_reports``, but unchanged months keep their published version."""
        reports = self.warehouse.reports
        calendar = self.warehouse.calendar
        months = calendar.whole_months(extent(spans))
        recomputed, _ = settle(conform_to_schema(self._report(months), schemas.REPORT))
        changed = (
            count_changes(reports.read(months), recomputed)
            .select("month")
            .distinct()
            .collect()
        )
        stale_months = {row.month for row in changed}.intersection(
            calendar.months(*spans)
        )
        if not stale_months:
            return {}
        partition_cols = ["month", "report", "level"]
        ordered = recomputed.repartition(*partition_cols).sortWithinPartitions(
            *partition_cols, "position"
        )
        return reports.publish(ordered, stale_months)

    def _report(self, months: Span | None = None) -> DataFrame:
        warehouse = self.warehouse
        tables = run_concurrently(
            warehouse.spark,
            partial(warehouse.hits.read, months),
            partial(warehouse.submissions.read, months),
            lambda: self.flow.inputs["report_segments"],
        )
        return monthly_report(*tables, warehouse.calendar)

    def expire_reports(self, job_name: str) -> None:
        """Unpublish each month once the job has fully loaded and published the following month."""
        warehouse = self.warehouse
        expired = find_expired_months(
            warehouse.reports.read(),
            warehouse.ledger.read(),
            job_name,
            warehouse.calendar,
        )
        warehouse.reports.withdraw([row.month for row in expired.collect()])

    @staging_scope()
    def reenrich_hits(self, span: Span | None = None) -> Mapping:
        """Re-enrich stored hits with the current boundaries. Returns total and changed row counts."""
        hits = self.warehouse.hits
        hits.recover()
        reenriched, metrics = stage(
            enrichment.reenrich_hits(hits.read(span, with_batch=True), self.flow.atlas),
            hit_rows="count(*)",
            changed_rows="count_if(changed)",
        )
        if metrics["changed_rows"]:
            hits.replace(reenriched, span)
        log.info(
            "Checked the hits of %s against the map: %s", span or "all time", metrics
        )
        return metrics
