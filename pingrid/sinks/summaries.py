"""End-of-run summaries and notifications."""

import json
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

RUNS_SCHEMA = {
    "job_name": "string",
    "command": "string",
    "window_start": "timestamp",
    "window_end": "timestamp",
    "status": "string",
    "failed_stage": "string",
    "failure_message": "string",
    "kept": "bigint",
    "dropped_error": "bigint",
    "dropped_no_latlong": "bigint",
    "submission_rows": "bigint",
    "started_at": "timestamp",
    "duration_seconds": "double",
    "report_path": "string",
    "details": "string",
}


@dataclass
class RunSummary:
    """Run status and metrics. A failed run reports no counts, since its window will be reloaded.

    ``report_path`` points to the overall report of the latest published month. ``details`` holds
    the data quality metrics of each stage and the path of every report.
    """

    job_name: str
    command: str
    started_at: datetime
    window_start: datetime | None = None
    window_end: datetime | None = None
    status: str | None = None
    failed_stage: str | None = None
    failure_message: str | None = None
    kept: int = 0
    dropped_error: int = 0
    dropped_no_latlong: int = 0
    submission_rows: int = 0
    duration_seconds: float = 0.0
    report_path: str | None = None
    details: dict = field(default_factory=dict)

    def as_row(self) -> dict:
        """Return the summary as a row of the runs table."""
        return vars(self) | {
            "details": json.dumps(self.details, default=datetime.isoformat)
        }

    def to_json(self) -> str:
        """Serialize all fields to JSON, adding a one-line ``text`` message for chat services."""
        outcome = (
            f"{self.status} in {self.failed_stage}"
            if self.failed_stage
            else self.status
        )
        window = (
            f", {self.window_start} to {self.window_end}" if self.window_start else ""
        )
        text = f"{self.job_name} {self.command}{window}: {outcome}"
        return json.dumps({"text": text} | vars(self), default=datetime.isoformat)


Notifier = Callable[[RunSummary], None]


def make_webhook_notifier(url: str, timeout_seconds: float = 15) -> Notifier:
    """Create a notifier that posts each summary to ``url`` as JSON."""

    def post_summary(summary: RunSummary) -> None:
        try:
            request = urllib.request.Request(
                url, summary.to_json().encode(), {"Content-Type": "application/json"}
            )
            urllib.request.urlopen(request, timeout=timeout_seconds).close()
        except (OSError, ValueError) as error:
            # Webhook URLs contain a signature, which must not leak into logs via error messages.
            status = getattr(error, "code", type(error).__name__)
            raise ConnectionError(
                f"The webhook did not take the summary: {status}"
            ) from None

    return post_summary
