"""Entry points for scheduled and manual jobs. Every run emits a summary, even on failure."""

import logging
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pingrid.execution import staging_scope, run_concurrently
from pingrid.frames import collect_spans
from pingrid.functions.time import Span, extent, merge_spans
from pingrid.operators.classification import DISPOSITIONS
from pingrid.operators.repair import LOADED, classify_ledger_gaps
from pingrid.operators.reports import OVERALL
from pingrid.operators.windows import FAILED, RUNNING, SUCCESS, get_initial_start
from pingrid.plans.batch_repair import BatchRepair
from pingrid.plans.dataflow import Dataflow
from pingrid.plans.stages import Stages
from pingrid.settings import Settings
from pingrid.sinks import Warehouse
from pingrid.sinks.archive import Archive
from pingrid.sinks.ledger import Window
from pingrid.sinks.summaries import Notifier, RunSummary, make_webhook_notifier
from pingrid.sources import Inputs

log = logging.getLogger(__name__)

# Stage names used in run summaries to label metrics and identify the failed stage.
ARCHIVE_STAGE = "log archiving"
WINDOW_STAGE = "window selection"
LOGS_STAGE = "API logs processing"
SUBMISSIONS_STAGE = "submissions geo-enrichment"
CORRECTION_STAGE = "hit correction"
BATCH_CORRECTION_STAGE = "streamed hit correction"
REPORTS_STAGE = "monthly report refresh"
LEDGER_STAGE = "ledger update"
RETENTION_STAGE = "report retention"


class NoSuccessfulWindowError(LookupError):
    """Raised when the ledger has no successful window to export."""


class _RunTracker:
    """Tracks a run's per-stage metrics and which stage raised an error."""

    def __init__(self, job_name: str, command: str) -> None:
        self.summary = RunSummary(job_name, command, datetime.now(UTC))
        self._stage_of: dict[Exception, str] = {}
        self._began = time.monotonic()

    def cover(self, span: Span | None) -> None:
        if span:
            self.summary.window_start, self.summary.window_end = span.start, span.end

    def do(
        self, stage: str, func: Callable[..., Mapping | None], *args
    ) -> Mapping | None:
        try:
            metrics = func(*args)
        except Exception as error:
            self._stage_of[error] = stage
            raise
        if metrics is not None:
            self.summary.details[stage] = metrics
        return metrics

    def end(self, error: Exception | None) -> RunSummary:
        summary = self.summary
        details = self.summary.details
        summary.duration_seconds = time.monotonic() - self._began
        if error:
            summary.status, summary.failed_stage = FAILED, self._stage_of.get(
                error, WINDOW_STAGE
            )
            summary.failure_message = f"{type(error).__name__}: {error}".strip()
            return summary
        summary.status = SUCCESS
        counts = details.get(LOGS_STAGE, {}) | details.get(SUBMISSIONS_STAGE, {})
        for name in (*DISPOSITIONS, "submission_rows"):
            setattr(summary, name, counts.get(name, 0))
        if published := details.get(REPORTS_STAGE):
            summary.report_path = published[max(published)][OVERALL]
        return summary


class Jobs:
    """Runs the jobs for one deployment. All state between runs is persisted in the warehouse."""

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        notifiers: Sequence[Notifier] = (),
        stages: type[Stages] = Stages,
    ) -> None:
        self.settings = settings
        self.warehouse = Warehouse(
            spark,
            settings.warehouse,
            settings.calendar,
            settings.report_format,
            settings.publish,
        )
        self.archive = settings.archive and Archive(
            spark, settings.archive, settings.calendar
        )
        self.response_index = (self.archive or self.warehouse).response_index
        self._stages = stages
        self._notifiers = [self._store_summary, *notifiers]
        if settings.webhook_url:
            self._notifiers.append(make_webhook_notifier(settings.webhook_url))

    def stages(self) -> Stages:
        """Build stages over the current source data. Logs come from the archive, if configured."""
        settings = self.settings
        sources = {**settings.sources, **(self.archive.sources if self.archive else {})}
        flow = Dataflow(
            Inputs(self.warehouse.spark, sources),
            settings.fallback_metres,
            settings.grid,
            settings.calendar,
            self.response_index,
        )
        return self._stages(flow, self.warehouse)

    def archive_logs(self, delivery_id: str) -> RunSummary:
        """Append the current source logs to the archive, at most once per ``delivery_id``."""

        def ingest_logs() -> Mapping:
            if not self.archive:
                raise LookupError("The settings name no archive")
            if not (logs := Inputs(self.warehouse.spark, self.settings.sources).logs()):
                raise FileNotFoundError("None of the logs has been delivered")
            return {"logs": list(logs), "is_new": self.archive.take(delivery_id, logs)}

        with self._running("archive") as run:
            run.do(ARCHIVE_STAGE, ingest_logs)
        return run.summary

    def next_window(self, now: datetime) -> Window:
        """Return the next window to load, even if it has not ended yet."""
        calendar = self.settings.calendar
        if window := self.warehouse.ledger.next_window(self.settings.job_name):
            return window
        start = calendar.anchor
        if self.settings.start_at_first_request:
            start = get_initial_start(
                self.stages().flow.inputs["request_logs"], calendar, now
            )
        return Window(Span(start, start + calendar.window_length))

    def run_next_window(self, now: datetime | None = None) -> RunSummary | None:
        """Load the next window and refresh its reports, provided it has ended by ``now``."""
        due = self._due_windows("run", now)
        return self._load("run", self.stages(), due[:1]) if due else None

    def catch_up(self, now: datetime | None = None) -> list[RunSummary]:
        """Load every window that has ended by ``now``.

        Windows are processed in batches to amortize the cost of the response lookup and the
        report refresh.
        """
        due = self._due_windows("catch-up", now)
        batch_size = self.settings.windows_per_pass
        stages = self.stages()
        batches = (due[i : i + batch_size] for i in range(0, len(due), batch_size))
        return [self._load("catch-up", stages, windows) for windows in batches]

    def export_submissions(self) -> RunSummary:
        """Merge the submissions of the latest successful window, and refresh its reports."""
        with self._running("export") as run:
            window = self.warehouse.ledger.latest_successful_window(
                self.settings.job_name
            )
            if window is None:
                raise NoSuccessfulWindowError(
                    f"{self.settings.job_name} has no successful window"
                )
            self._export(run, self.stages(), window.span)
        return run.summary

    def backfill_submissions(self, spans: Sequence[Span]) -> list[RunSummary]:
        """Merge each span's submissions in order, and refresh the overlapping monthly reports."""
        stages, summaries = self.stages(), []
        for span in spans:
            with self._running("export") as run:
                self._export(run, stages, span)
            summaries.append(run.summary)
        return summaries

    def refresh_reports(self, span: Span | None = None) -> RunSummary:
        """Republish the months overlapping ``span`` (default: all), e.g. after segments change."""
        with self._running("refresh-reports") as run:
            run.cover(span)
            run.do(REPORTS_STAGE, self.stages().refresh_reports, span)
        return run.summary

    def rebuild(self, span: Span | None = None) -> RunSummary:
        """Load the logs and submissions for ``span`` (default: all time), ignoring the ledger.

        The span's stored hits are overwritten, so its source logs must still exist.
        """
        with self._running("rebuild") as run:
            run.cover(span)
            self._load_and_report(run, self.stages(), [span] if span else [])
        return run.summary

    def repair(self, span: Span | None = None) -> RunSummary:
        """Apply late-arriving responses to batch and streamed data in ``span`` (default: all time).

        Unaffected ranges and unchanged monthly reports are not rewritten. The new response marks
        are committed last, so an interrupted repair is retried and a completed one is skipped.
        Any stream that writes hits must be stopped while this runs.
        """

        def reload_ranges() -> Mapping:
            for stale_range in stale_ranges:
                stages.reload_changed(stale_range, response_counts)
            return {
                "late_responses": sum(late_counts.values()),
                "ranges": list(map(str, stale_ranges)),
            }

        with self._running("repair") as run, staging_scope():
            run.cover(span)
            stages = self.stages()
            marks, response_counts = stages.outgrown_marks(span)
            late_counts = dict(collect_spans(marks, "gained"))
            if stale_ranges := merge_spans(late_counts):
                run.do(CORRECTION_STAGE, reload_ranges)
                run.do(REPORTS_STAGE, stages.refresh_changed_reports, stale_ranges)
                run.do(LEDGER_STAGE, self.warehouse.response_marks.add, marks)
            if batch_repair := BatchRepair.find(
                stages, stages.warehouse.arrivals, span
            ):
                run.do(BATCH_CORRECTION_STAGE, batch_repair.reload)
                run.do(
                    REPORTS_STAGE, stages.refresh_changed_reports, batch_repair.ranges
                )
                run.do(LEDGER_STAGE, batch_repair.mark_done)
        return run.summary

    def gaps(self) -> DataFrame:
        """Return the gaps in the job's ledger and how ``backfill_gaps`` would handle each."""
        ledger = self.warehouse.ledger.read(self.settings.job_name)
        return classify_ledger_gaps(ledger, self.stages().flow.requests())

    def backfill_gaps(self) -> list[RunSummary]:
        """Backfill each scheduling gap covered by the logs, updating the reports and the ledger."""
        stages = self.stages()
        ledger = self.warehouse.ledger
        summaries = []
        for gap, outcome in collect_spans(self.gaps(), "outcome"):
            if outcome != LOADED:
                log.info("The gap from %s is left: %s", gap, outcome)
                continue
            with self._running("backfill-gaps") as run:
                run.cover(gap)
                (last_id,) = self._load_and_report(run, stages, [gap])["last_ids"]
                gap_window = Window(gap).advanced_to(last_id)
                run.do(
                    LEDGER_STAGE, ledger.close_gap, self.settings.job_name, gap_window
                )
            summaries.append(run.summary)
        return summaries

    def reenrich(self, span: Span | None = None) -> RunSummary:
        """Re-enrich stored hits after boundary data changes, and republish their monthly reports."""
        with self._running("reenrich") as run:
            run.cover(span)
            stages = self.stages()
            run.do(CORRECTION_STAGE, stages.reenrich_hits, span)
            run.do(REPORTS_STAGE, stages.refresh_reports, span)
        return run.summary

    def _load_and_report(
        self, run: _RunTracker, stages: Stages, windows: Sequence[Span]
    ) -> Mapping:
        """Load logs and submissions concurrently, then refresh the reports if both succeed."""
        log_metrics, _ = run_concurrently(
            self.warehouse.spark,
            lambda: run.do(LOGS_STAGE, stages.load_logs, windows),
            lambda: run.do(SUBMISSIONS_STAGE, stages.load_submissions, extent(windows)),
        )
        run.do(REPORTS_STAGE, stages.refresh_reports, extent(windows))
        return log_metrics

    @staticmethod
    def _export(run: _RunTracker, stages: Stages, span: Span) -> None:
        run.cover(span)
        run.do(SUBMISSIONS_STAGE, stages.load_submissions, span)
        run.do(REPORTS_STAGE, stages.refresh_reports, span)

    def _due_windows(self, command: str, now: datetime | None) -> list[Window]:
        now = now or datetime.now(UTC)
        with self._running(command, report_success=False):
            due, window = [], self.next_window(now)
        while window.span.end <= now:
            due.append(window)
            end = window.span.end
            window = Window(Span(end, end + self.settings.calendar.window_length))
        return due

    def _load(
        self, command: str, stages: Stages, windows: Sequence[Window]
    ) -> RunSummary:
        """Load consecutive windows.

        Only the first window is marked as running or failed, because a restart resumes from the
        latest ledger row. Success is recorded last, so the windows are retried after a crash at
        any point, including during report publishing.
        """
        job_name = self.settings.job_name
        record = self.warehouse.ledger.record
        spans = [window.span for window in windows]
        with self._running(command) as run:
            run.cover(extent(spans))
            run.do(LEDGER_STAGE, record, job_name, RUNNING, windows[:1])
            try:
                log_metrics = self._load_and_report(run, stages, spans)
            except Exception:
                with _log_and_suppress_errors("mark the window as failed"):
                    record(job_name, FAILED, windows[:1])
                raise
            completed_windows = list(
                map(Window.advanced_to, windows, log_metrics["last_ids"])
            )
            run.do(LEDGER_STAGE, record, job_name, SUCCESS, completed_windows)
            if self.settings.expire_reports:
                run.do(RETENTION_STAGE, stages.expire_reports, job_name)
        return run.summary

    @contextmanager
    def _running(
        self, command: str, report_success: bool = True
    ) -> Iterator[_RunTracker]:
        run = _RunTracker(self.settings.job_name, command)
        try:
            yield run
        except Exception as error:
            self._deliver(run.end(error))
            raise
        if report_success:
            self._deliver(run.end(None))

    def _deliver(self, summary: RunSummary) -> None:
        log.log(
            logging.ERROR if summary.failed_stage else logging.INFO,
            "%s",
            summary.to_json(),
        )
        for notify in self._notifiers:
            with _log_and_suppress_errors("deliver the run summary"):
                notify(summary)

    def _store_summary(self, summary: RunSummary) -> None:
        self.warehouse.runs.add([summary.as_row()])


@contextmanager
def _log_and_suppress_errors(intent: str) -> Iterator[None]:
    """Log and suppress bookkeeping errors so they cannot fail a run or mask its original error."""
    try:
        yield
    except Exception:
        log.exception("Could not %s", intent)
