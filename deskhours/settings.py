"""Job configuration: dotted keys from a TOML file, the environment or the Spark session."""

from __future__ import annotations

import json
import os
import tomllib
from collections.abc import Callable, Iterator, Mapping
from datetime import time
from typing import Any

from pyspark.sql import SparkSession

from deskhours.rules import DEFAULT_RULES, Rules
from deskhours.sources.database import Database

SESSION_PREFIX = "spark.deskhours."
PASSWORD_VARIABLE = "DESKHOURS_DATABASE_PASSWORD"


def _flatten_config(
    values: Mapping[str, Any], prefix: str = ""
) -> Iterator[tuple[str, str]]:
    for key, value in values.items():
        if isinstance(value, Mapping):
            yield from _flatten_config(value, f"{prefix}{key}.")
        elif value is not None and str(value).strip():
            yield prefix + key, (
                json.dumps(value) if isinstance(value, bool | list) else str(value)
            )


def flag(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError("expected true or false")
    return text.lower() == "true"


def names(text: str) -> list[str]:
    parsed = json.loads(text)
    if not isinstance(parsed, list) or not all(
        isinstance(name, str) for name in parsed
    ):
        raise ValueError('expected a list of names, such as ["kiosk"]')
    return parsed


class Settings:
    """Configuration values stored as strings.

    Later sources override earlier ones, and empty values are treated as unset.
    """

    def __init__(self, *sources: Mapping[str, Any]) -> None:
        self._values = {
            key: value for source in sources for key, value in _flatten_config(source)
        }

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        config_file: str | None = None,
        overrides: Mapping[str, Any] | None = None,
    ) -> Settings:
        """Merge ``spark.deskhours.*``, a TOML file, the password env var and overrides."""
        session_config = {
            key.removeprefix(SESSION_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SESSION_PREFIX)
        }
        file_config = {}
        if config_file is not None:
            with open(config_file, "rb") as file:
                file_config = tomllib.load(file)
        env_config = {"database.password": os.environ.get(PASSWORD_VARIABLE)}
        return cls(session_config, file_config, env_config, overrides or {})

    def __contains__(self, key: str) -> bool:
        return key in self._values

    def updated(self, values: Mapping[str, Any]) -> Settings:
        return Settings(self._values, values)

    def section(self, name: str) -> dict[str, str]:
        """Return the settings under ``name.``, with that prefix stripped from the keys."""
        prefix = f"{name}."
        return {
            key.removeprefix(prefix): value
            for key, value in self._values.items()
            if key.startswith(prefix)
        }

    def require(self, key: str, parse: Callable[[str], Any] = str) -> Any:
        if key not in self:
            raise ValueError(f"the setting {key} is missing")
        try:
            return parse(self._values[key])
        except ValueError as error:
            raise ValueError(f"the setting {key} is invalid: {error}") from error

    def get(
        self, key: str, default: Any = None, parse: Callable[[str], Any] = str
    ) -> Any:
        return self.require(key, parse) if key in self else default

    def rules(self, *required: str) -> Rules:
        """Parse the ``rules`` section. Unset rules use their defaults unless ``required``."""
        parsers = {
            "min_idle_run": int,
            "sample_minutes": int,
            "days": int,
            "shift_start": time.fromisoformat,
        }
        for name in required:
            self.require(f"rules.{name}")
        return Rules(
            **{
                name: self.get(f"rules.{name}", getattr(DEFAULT_RULES, name), parse)
                for name, parse in parsers.items()
            }
        )

    def database(self) -> Database:
        """Build a ``Database`` from the ``database`` section."""
        conn_args = (
            self.require(f"database.{key}")
            for key in ("url", "name", "user", "password")
        )
        return Database(*conn_args, options=self.section("database.options"))
