"""Working hours, idle time and attendance from workstation activity logs, on Spark."""

from deskhours.rules import Rules

__all__ = ["Rules"]
