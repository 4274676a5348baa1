"""Business rules for deriving hours and lateness from activity samples."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import time


@dataclass(frozen=True)
class Rules:
    """Parameters shared by all reports.

    Attributes:
        min_idle_run: the minimum number of consecutive inactive samples that counts as idle time.
        sample_minutes: the sampling interval in minutes.
        days: the divisor for average hours, regardless of how many days a user attended.
        shift_start: the time of day after which an arrival is late.
    """

    min_idle_run: int = 6
    sample_minutes: int = 5
    days: int = 6
    shift_start: time = time(9)

    def __post_init__(self) -> None:
        for name in ("min_idle_run", "sample_minutes", "days"):
            value = getattr(self, name)
            if not isinstance(value, int) or value < 1:
                raise ValueError(
                    f"{name} must be a whole number of at least 1, not {value!r}"
                )
        if (
            not isinstance(self.shift_start, time)
            or self.shift_start.tzinfo is not None
        ):
            raise ValueError(
                f"shift_start must be a time without a zone, not {self.shift_start!r}"
            )

    @property
    def sample_seconds(self) -> int:
        return self.sample_minutes * 60

    @property
    def missed_sample_seconds(self) -> int:
        """The gap threshold in seconds for detecting a missed sample (1.5 sampling intervals)."""
        return self.sample_minutes * 90


DEFAULT_RULES = Rules()
