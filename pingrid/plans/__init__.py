"""Jobs that connect operators to sources and sinks, tracked with a ledger and a run summary."""

from pingrid.plans.dataflow import Dataflow
from pingrid.plans.jobs import Jobs
from pingrid.plans.stages import Stages

__all__ = ["Dataflow", "Jobs", "Stages"]
