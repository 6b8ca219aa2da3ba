"""Deployment settings and TOML parsing."""

import os
import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pingrid.functions.time import Calendar
from pingrid.operators.containment import GridConfig
from pingrid.operators.enrichment import FALLBACK_METRES
from pingrid.sources import Source, folder_sources
from pingrid.sources.inputs import SCHEMAS
from pingrid.sources.mapped import QUALIFIED_NAME_PATTERN

DEFAULT_JOB = "api_geo"


class SettingsError(ValueError):
    """Raised when the settings are incomplete or inconsistent."""


@dataclass(frozen=True)
class Settings:
    """Where a deployment reads and writes, and how it cuts time. See ``pingrid.example.toml``."""

    sources: Mapping[str, Source]
    warehouse: str
    job_name: str = DEFAULT_JOB
    calendar: Calendar = Calendar()
    grid: GridConfig = GridConfig()
    start_at_first_request: bool = False
    windows_per_pass: int = 10
    fallback_metres: float = FALLBACK_METRES
    report_format: str = "parquet"
    expire_reports: bool = False
    publish: Mapping[str, str] = field(default_factory=dict)
    archive: str | None = None
    webhook_url: str | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.sources) - set(SCHEMAS)):
            raise SettingsError(
                f"Unknown sources {unknown}; the known ones are {list(SCHEMAS)}"
            )
        if self.report_format not in ("parquet", "csv"):
            raise SettingsError("report_format is either 'parquet' or 'csv'")
        for table, view in self.publish.items():
            if table not in ("hits", "submissions") or not re.fullmatch(
                QUALIFIED_NAME_PATTERN, view
            ):
                raise SettingsError(
                    "publish gives catalog names to 'hits' and 'submissions'"
                )
        if self.windows_per_pass < 1 or self.fallback_metres < 0:
            raise SettingsError(
                "windows_per_pass is at least 1 and fallback_metres at least 0"
            )

    @classmethod
    def from_toml(cls, text: str) -> "Settings":
        """Parse TOML, expanding ``${NAME}`` and ``${NAME:-default}`` environment variables."""
        try:
            config = _expand_env_vars(tomllib.loads(text))
            return cls(
                _sources(config.pop("source_folder", None), config.pop("sources", {})),
                calendar=Calendar(**config.pop("calendar", {})),
                grid=GridConfig(**config.pop("grid", {})),
                **config,
            )
        except (AttributeError, KeyError, TypeError, ValueError) as error:
            raise SettingsError(f"Invalid settings: {error}") from error


def _sources(folder: str | None, overrides: Mapping[str, dict]) -> dict[str, Source]:
    """Build the folder's default sources and apply the per-source overrides."""
    sources = folder_sources(folder) if folder else {}
    for name, config in overrides.items():
        inherit_path = name in sources and not config.keys() & {"table", "query"}
        sources[name] = Source(
            **({"path": sources[name].path} if inherit_path else {}) | config
        )
    return sources


def _resolve_env_var(mention: re.Match) -> str:
    value = os.environ.get(mention["name"], mention["default"])
    if value is None:
        raise SettingsError(f"the environment variable {mention['name']} is not set")
    return value


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    if isinstance(value, str):
        return re.sub(
            r"\$\{(?P<name>\w+)(?::-(?P<default>[^}]*))?\}", _resolve_env_var, value
        )
    return value
