"""Lakehouse layout: zone folders for each object and the Bronze table location.

A lakehouse root holds ``Files/<Zone>/<system>/<table>[/yyyy/MM/dd/HH/mm]``
for the Landing, Staging, Archive and Quarantine zones and ``Tables/<name>``
for tables. Landing has no minute folder; the other zones use the wall-clock
minute of the load in the business time zone.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from zoneinfo import ZoneInfo

BUSINESS_ZONE = "Australia/Sydney"


def minute_folder(as_of: _dt.datetime, zone: str = BUSINESS_ZONE) -> str:
    """``yyyy/MM/dd/HH/mm`` of the wall-clock minute of ``as_of`` in ``zone``."""
    return as_of.astimezone(ZoneInfo(zone)).strftime("%Y/%m/%d/%H/%M")


class Zones:
    """Relative and absolute zone paths of one object for one load."""

    def __init__(self, root: str, system: str, table: str, as_of: _dt.datetime,
                 zone: str = BUSINESS_ZONE):
        self.root = root.rstrip("/")
        minute = minute_folder(as_of, zone)
        self.landing = f"Landing/{system}/{table}"
        self.staging = f"Staging/{system}/{table}/{minute}"
        self.archive = f"Archive/{system}/{table}/{minute}"
        self.quarantine = f"Quarantine/{system}/{table}/{minute}"

    def files(self, rel: str) -> str:
        return f"{self.root}/Files/{rel}"


def landing_folder(root: str, system: str, table: str) -> str:
    """A new Landing folder for one load, so that a load never reads or blocks another."""
    return f"{root.rstrip('/')}/Files/Landing/{system}/{table}/load_{uuid.uuid4().hex}"


def table_path(root: str, name: str) -> str:
    """Absolute folder of table ``name`` in the lakehouse at ``root``."""
    return f"{root.rstrip('/')}/Tables/{name}"
