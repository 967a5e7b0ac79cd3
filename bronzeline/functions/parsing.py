"""Lenient parsers for text that arrives from control tables and logs.

Every parser returns NULL for text it cannot read instead of raising, so one
bad value never fails a whole load (ANSI mode stays on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the text forms in which run times are stored, in the order tried:
# ISO with a literal Z, space-separated, and ISO with milliseconds and +0000.
ISO_Z = "yyyy-MM-dd'T'HH:mm:ss'Z'"
SPACE_SEPARATED = "yyyy-MM-dd HH:mm:ss"
ISO_MILLIS_OFFSET = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"

RUN_TIME_FORMATS = (ISO_Z, SPACE_SEPARATED, ISO_MILLIS_OFFSET)


def parse_utc(text: Column, fmt: str) -> Column:
    """Parse ``text`` written with pattern ``fmt`` as an instant; NULL when it does not parse.

    A pattern ending in the offset letter ``Z`` reads the offset from the text.
    A pattern ending in a literal ``'Z'`` or with no zone reads UTC. The
    session time zone plays no part: an explicit ``+0000`` is appended before
    parsing.
    """
    if fmt.endswith("'Z'"):
        body = fmt[: -len("'Z'")]
        return F.when(
            text.endswith("Z"),
            F.try_to_timestamp(
                F.concat(text.substr(F.lit(1), F.length(text) - 1), F.lit("+0000")),
                F.lit(body + "Z"),
            ),
        )
    if fmt.endswith("Z"):
        return F.try_to_timestamp(text, F.lit(fmt))
    return F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(fmt + "Z"))


def parse_first_utc(text: Column, formats=RUN_TIME_FORMATS) -> Column:
    """The instant given by the first of ``formats`` that reads ``text``."""
    return F.coalesce(*[parse_utc(text, f) for f in formats])


def format_iso_z(ts: Column) -> Column:
    """An instant written ``yyyy-MM-ddTHH:mm:ssZ`` in UTC, fraction dropped."""
    from bronzeline.functions.text import utc_wall_clock

    return F.date_format(utc_wall_clock(ts), ISO_Z)
