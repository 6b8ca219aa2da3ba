"""Read files, catalog tables and databases, mapping columns to the names the jobs expect."""

from pingrid.sources.inputs import Inputs, folder_sources
from pingrid.sources.mapped import Source, SourceError

__all__ = ["Inputs", "Source", "SourceError", "folder_sources"]
