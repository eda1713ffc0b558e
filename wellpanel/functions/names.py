"""Column expressions for file, folder and rate column names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellpanel.schema import RATE_ALIASES


def is_workbook(file_name: Column) -> Column:
    """Return whether a file name ends in ``.xlsx`` or ``.xls`` (case-sensitive). Null names return false."""
    return F.coalesce(
        file_name.endswith(".xlsx") | file_name.endswith(".xls"), F.lit(False)
    )


def timestamped_name(received_at: Column, file_name: Column) -> Column:
    """Prefix a file name with its timestamp, as ``yyyyMMdd_HHmmss_<name>``.

    The prefix is built from individual date and time fields because ``date_format`` shifts a
    ``timestamp_ntz`` value that falls in a daylight-saving gap of the session time zone.
    """
    parts = [
        extract(received_at)
        for extract in (F.year, F.month, F.dayofmonth, F.hour, F.minute, F.second)
    ]
    return F.concat(F.format_string("%04d%02d%02d_%02d%02d%02d_", *parts), file_name)


def sanitize_file_name(text: Column) -> Column:
    """Replace spaces and slashes with underscores so the text can be used in a file name."""
    return F.translate(text, " /", "__")


def folder_name(label: Column) -> Column:
    """Build a short ASCII folder name for any label. A hash suffix distinguishes labels with the same slug."""
    slug = F.substring(F.regexp_replace(label, "[^A-Za-z0-9]+", "_"), 1, 40)
    return F.concat_ws("-", slug, F.hex(F.xxhash64(label)))


def rate_column(alias: Column) -> Column:
    """Map ``oil``, ``gas`` or ``water`` (case-insensitive) to its rate column name, and anything else to null."""
    return F.coalesce(
        *[
            F.when(alias.rlike(rf"(?i)\A{word}\z"), rate)
            for word, rate in RATE_ALIASES.items()
        ]
    )


def name_at(names: Sequence[str], index: Column | str) -> Column:
    """Look up an element of a literal list by zero-based index."""
    return F.get(F.lit(list(names)).cast("array<string>"), index)
