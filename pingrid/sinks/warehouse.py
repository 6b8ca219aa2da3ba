"""The output tables of one deployment."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from pingrid import schemas
from pingrid.functions.time import Calendar, Span
from pingrid.sinks.ledger import Ledger
from pingrid.sinks.partitions import Journal, get_format_options
from pingrid.sinks.reports import ReportStore
from pingrid.sinks.response_index import ResponseIndex
from pingrid.sinks.summaries import RUNS_SCHEMA
from pingrid.sinks.table import Layout, Table


class Warehouse:
    """All output tables, each stored at ``<root>/<name>``.

    ``views`` maps ``hits`` and ``submissions`` to SQL view names. The views are registered whenever
    the warehouse is opened, so later processes can use them without a metastore.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        calendar: Calendar = Calendar(),
        report_format: str = "parquet",
        views: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root = root.rstrip("/")
        self.calendar = calendar
        self.tables: dict[str, Table] = {}
        self._views = views or {}

        rejects_layout = Layout(schemas.REJECTS, "created_at", ["reason"], sparse=True)
        unresolved_layout = Layout(
            schemas.UNRESOLVED, "created_at", format="csv", sparse=True
        )
        submissions_layout = Layout(schemas.LOCATED_SUBMISSIONS, "server_created_at")

        self.hits = self.table("hits", Layout(schemas.HITS, "created_at"))
        self.submissions = self.table("submissions", submissions_layout)
        self.rejects = self.table("rejects", rejects_layout)
        self.unresolved_hits = self.table("unresolved_hits", unresolved_layout)
        self.unresolved_submissions = self.table(
            "unresolved_submissions", unresolved_layout
        )
        self.reports = ReportStore(spark, root, calendar, report_format)

        self.ledger = Ledger(Journal(spark, f"{root}/ledger", schemas.LEDGER), calendar)
        self.runs = Journal(spark, f"{root}/runs", RUNS_SCHEMA)
        self.imports = Journal(spark, f"{root}/imports", {"imported_at": "timestamp"})
        self.response_marks = Journal(
            spark, f"{root}/response_marks", schemas.RESPONSE_WATERMARKS
        )
        self.loaded_rows = self.table(
            "loaded_rows", Layout(schemas.LOADED_ROWS, "created_at")
        )
        self.arrivals = self.table("arrivals", Layout(schemas.ARRIVALS, "created_at"))
        self.response_index = ResponseIndex(spark, f"{root}/response_index")

    def table(self, name: str, layout: Layout) -> Table:
        """Open and register the named table, which does not have to exist yet."""
        path = f"{self.root}/{name}"
        view = self._views.get(name)
        self.tables[name] = Table(self.spark, path, layout, self.calendar, view)
        return self.tables[name]

    def dump(
        self,
        name: str,
        output_path: str,
        format: str = "parquet",
        span: Span | None = None,
    ) -> None:
        """Export a table's current rows, or those in ``span``, to a new unpartitioned directory."""
        time_filterable = self.tables | {"reports": self.reports}
        tables = (
            time_filterable
            if span
            else time_filterable | {"ledger": self.ledger, "runs": self.runs}
        )
        if name not in tables:
            raise LookupError(f"There is no such table {name!r}, only {list(tables)}")
        df = tables[name].read(span) if span else tables[name].read()
        df.write.format(format).options(**get_format_options(format)).save(output_path)
