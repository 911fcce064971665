"""Timestamp columns: parsing the many layouts the sources write, zones, durations.

All parsers put an explicit offset into the text they hand to Spark, so results do
not depend on the session time zone.  Zone tokens are mapped here rather than by
Spark: ``BST`` must mean +01:00 (British Summer Time), which Spark's zone-name
parser does not guarantee.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone tokens a timestamp text may end with, and their offsets.
ZONE_OFFSETS = {"Z": "+00:00", "GMT": "+00:00", "UTC": "+00:00", "BST": "+01:00"}

# Layouts tried in this order, as Spark patterns.  Single letters accept unpadded
# fields: ISO with 'T'; date with 12-hour time and no space before AM/PM; the
# long English form; date with 24-hour time; ISO with microseconds.
TIMESTAMP_LAYOUTS = [
    "y-M-d'T'H:m:s",
    "y-M-d h:ma",
    "MMM d, y, h:m:s a",
    "y-M-d H:m:s",
    "y-M-d'T'H:m:s.SSSSSS",
]

_NARROW_NBSP = "\u202f"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The two ISO layouts (with 'T', optionally with a fraction) and the 24-hour layout,
# once an explicit offset is appended; Spark's cast reads these without a formatter.
_ISO_STAMPED = (r"^\d{4}-\d{1,2}-\d{1,2}(T\d{1,2}:\d{1,2}:\d{1,2}(\.\d{1,6})?| \d{1,2}:\d{1,2}:\d{1,2})"
                r" [+-]\d{2}:\d{2}$")

# The layouts of machine-written texts, zone included, which Spark's cast reads as they stand.
_PLAIN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2} ?([+-]\d{2}:?\d{2}|Z)\z"

# Wall-clock text, then an optional trailing zone token.
_ZONE_SPLIT = r"^(.*?)\s*(Z|GMT|UTC|BST|[+-]\d{2}:?\d{2})?$"


def _stamped_text(c) -> Column:
    """``<wall clock> <+hh:mm>``: the text with its zone token mapped to an explicit offset."""
    text = F.trim(F.regexp_replace(_col(c), _NARROW_NBSP, " "))
    wall = F.regexp_extract(text, _ZONE_SPLIT, 1)
    zone = F.regexp_extract(text, _ZONE_SPLIT, 2)
    named = F.coalesce(*[F.when(zone == k, F.lit(v)) for k, v in ZONE_OFFSETS.items()])
    numeric = F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, -2, 2))
    offset = F.when(zone == "", F.lit("+00:00")).otherwise(F.coalesce(named, numeric))
    return F.concat(wall, F.lit(" "), offset)


def parse_timestamp(c) -> Column:
    """Parse text in any known layout and zone to a UTC instant cut to whole seconds.

    A trailing ``Z``/``GMT``/``UTC`` means +00:00, ``BST`` +01:00, ``+hhmm`` or
    ``+hh:mm`` that offset (minutes honoured); no token means UTC.  U+202F counts
    as a space.  Texts that fit no layout give NULL.  The normalised text is bound
    once (through a one-element array) so the layouts do not each re-derive it; most
    texts are plain enough to need neither.
    """
    text = _col(c)
    def try_layouts(stamped: Column) -> Column:
        iso = F.when(stamped.rlike(_ISO_STAMPED), stamped.try_cast("timestamp"))
        return F.coalesce(iso, *[F.try_to_timestamp(stamped, F.lit(f"{layout} XXX")) for layout in TIMESTAMP_LAYOUTS])

    plain = F.when(text.rlike(_PLAIN), text.try_cast("timestamp"))
    parsed = F.element_at(F.transform(F.array(_stamped_text(text)), try_layouts), 1)
    return F.date_trunc("second", F.coalesce(plain, parsed))


# Date, 24-hour time and a numeric offset: the health export layout (``yyyy-MM-dd HH:mm:ss
# +hhmm``), unpadded fields and ``+hh:mm`` included.
_PLAIN_OFFSET = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} [+-]\d{4}\z"
_OFFSET_LAYOUT = r"^\s*\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\s*[+-]\d{2}:?\d{2}\s*$"


def parse_offset_timestamp(c) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss ±hhmm`` (the health export layout) to a UTC instant.

    Text that has the layout is read by Spark's own string-to-timestamp cast, which
    honours the written offset and needs no pattern formatter; impossible dates give
    NULL, as does text without the layout.
    """
    text = _col(c)
    plain = F.when(text.rlike(_PLAIN_OFFSET), text.try_cast("timestamp"))
    return plain.when(text.rlike(_OFFSET_LAYOUT), F.trim(text).try_cast("timestamp"))


def wall_clock_date(c) -> Column:
    """Calendar date of a ``yyyy-MM-dd ...`` text as written, ignoring its offset."""
    text = _col(c)
    padded = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2} "), F.substring(text, 1, 10).try_cast("date"))
    return padded.when(text.rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}(\s|$)"),
                       F.regexp_extract(text, r"^\s*(\S+)", 1).try_cast("date"))


def wall_clock_hour(c) -> Column:
    """Hour of a ``yyyy-MM-dd HH:mm:ss ...`` text as written, ignoring its offset."""
    text = _col(c)
    hour = F.regexp_extract(text, r"^\s*\S+\s+(\d{1,2}):", 1)
    padded = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:"), F.substring(text, 12, 2).cast("int"))
    return padded.when(hour != "", hour.cast("int"))


def local_date_hour(created, start) -> tuple[Column, Column]:
    """``date`` from the creation wall clock and ``hour`` from the start wall clock."""
    return wall_clock_date(created), wall_clock_hour(start)


def localise_to_utc(local_text, zone: str = "Europe/London", layouts=("y-M-d h:ma", "y-M-d h:m a", "y-M-d H:m")) -> Column:
    """Read wall-clock text in a named zone and return the UTC instant.

    A repeated autumn hour takes the earlier instant; a skipped spring hour is moved
    forward by the gap, which reads it at the winter offset.
    """
    stamped = F.concat(F.trim(_col(local_text)), F.lit(" +00:00"))
    as_utc = F.coalesce(*[F.try_to_timestamp(stamped, F.lit(f"{layout} XXX")) for layout in layouts])
    wall = utc_wall_clock(as_utc)
    return F.make_timestamp(F.year(wall), F.month(wall), F.dayofmonth(wall), F.hour(wall), F.minute(wall),
                            F.second(wall), F.lit(zone))


def normalise_date(c, formats=("y-M-d H:m:s", "y-M-d", "d/M/y")) -> Column:
    """First of ``formats`` that fits, as a date; NULL when none does."""
    text = F.trim(_col(c))
    return F.coalesce(*[F.to_date(F.try_to_timestamp(text, F.lit(fmt))) for fmt in formats])


def duration(start, end, unit: str = "hours") -> Column:
    """Elapsed time between two instants, fractional, in ``seconds``/``minutes``/``hours``."""
    seconds = F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))
    divisor = {"seconds": 1, "minutes": 60, "hours": 3600}[unit]
    return seconds / F.lit(float(divisor)) if divisor != 1 else seconds


def seconds_to_minutes(c) -> Column:
    return _col(c) / F.lit(60.0)


def utc_wall_clock(c) -> Column:
    """The UTC wall clock of an instant as ``timestamp_ntz``, whatever the session zone.

    Counted from the epoch, as the local time of a session repeats an hour in autumn.
    """
    seconds = (F.unix_micros(_col(c)).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def format_iso_utc(c) -> Column:
    """Canonical ``yyyy-MM-ddTHH:mm:ssZ`` text of an instant, in UTC."""
    return F.date_format(utc_wall_clock(c), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def utc_date(c) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(utc_wall_clock(c))


def zone_date(c, zone: str) -> Column:
    """Calendar date of an instant in a named zone."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(c)))
