"""Column functions built from Catalyst expressions."""

from selftrace.functions.numbers import round_floats, round_half_even, round_half_up, to_number
from selftrace.functions.text import (
    build_url,
    clean_column_name,
    combine_date_time,
    composite_key,
    defang_text,
    extract_channel_id,
    extract_content_id,
    first_available,
    html_unescape,
    nullif_empty,
    recode,
    split_camel_case,
    split_to_columns,
    strip_tags,
    strip_whitespace,
    suffix_after,
)
from selftrace.functions.time import (
    duration,
    format_iso_utc,
    local_date_hour,
    localise_to_utc,
    normalise_date,
    parse_offset_timestamp,
    parse_timestamp,
    seconds_to_minutes,
    utc_date,
    zone_date,
)

__all__ = [
    "build_url", "clean_column_name", "combine_date_time", "composite_key", "defang_text", "duration",
    "extract_channel_id", "extract_content_id", "first_available", "format_iso_utc", "html_unescape",
    "local_date_hour", "localise_to_utc", "normalise_date", "nullif_empty", "parse_offset_timestamp",
    "parse_timestamp", "recode", "round_floats", "round_half_even", "round_half_up", "seconds_to_minutes",
    "split_camel_case", "split_to_columns", "strip_tags", "strip_whitespace", "suffix_after", "to_number",
    "utc_date", "zone_date",
]
