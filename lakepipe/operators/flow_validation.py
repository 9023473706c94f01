"""Validation of landed flow CSV lines against their declared ranges.

Each bad line gets exactly one reason, the first that applies:

1. ``field_count``  - not exactly 27 fields
2. ``empty_field``  - some field is empty
3. ``not_a_number`` - a number field is not a plain unsigned integer
4. ``out_of_range`` - a number field exceeds its unsigned width
5. ``bad_ip``       - an IP field is not four dot-separated integers 0..255

The timestamp text is not checked here (see ``flow_time_summary``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakepipe.operators.rows import keep_flagged
from lakepipe.sources.flow_csv import (FLOW_COLUMNS, FLOW_NAMES, is_data_line,
                                       split_flow_text, strip_line_end)

TEXT_FIELDS = {"timestamp", "id_string", "ip_string1", "ip_string2",
               "data_string1", "data_string2", "data_string3", "data_string4"}
NUMBER_FIELDS = [n for n, _ in FLOW_COLUMNS if n not in TEXT_FIELDS]
IP_FIELDS = ("ip_string1", "ip_string2")


def upper_bound(name: str) -> int:
    """Largest allowed value of an unsigned field, from its name."""
    if name.startswith("one_or_zero"):
        return 1
    if "_uint8" in name:
        return 255
    if "_uint16" in name:
        return 65535
    if "_uint64" in name:
        return 2 ** 64 - 1
    raise ValueError(f"not an unsigned field: {name}")


def field_count(line) -> Column:
    """Number of comma-separated fields, a quoted section counting as text."""
    unquoted = F.regexp_replace(strip_line_end(line), r'"[^"]*"', "Q")
    return F.size(F.split(unquoted, ",", -1))


# One dotted quad of integers 0..255 (leading zeros allowed).
_OCTET = r"0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"


def _too_large(c: Column, bound: int) -> Column:
    """Digit text above ``bound``; longer than 38 digits counts as too large."""
    return F.coalesce(c.try_cast("decimal(38,0)") > F.lit(str(bound)).cast("decimal(38,0)"),
                      F.lit(True))


def flow_line_problems(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, line, reason)`` for every data line that fails."""
    flagged = flow_line_reasons(lines)
    return keep_flagged(flagged.withColumn("_bad", F.col("reason").isNotNull()), "_bad")


def flow_lines_passing(lines: DataFrame) -> DataFrame:
    """The data lines that pass every check, as ``(file_name, line_no, line)``.

    The checks are recomputed rather than joined against the quarantine:
    validation is per line, so this stays a narrow scan with no shuffle.
    """
    flagged = flow_line_reasons(lines)
    return keep_flagged(flagged.withColumn("_ok", F.col("reason").isNull()), "_ok").drop("reason")


def flow_line_reasons(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, line, reason)`` for every data line; NULL reason passes."""
    data = lines.where(is_data_line()).select(
        "file_name", "line_no", "line",
        field_count("line").alias("_n"),
        split_flow_text("line").alias("_r"))
    f = {n: F.col("_r")[n] for n in FLOW_NAMES}
    # All checks of a kind are folded into one expression per line: one
    # NULL test, one anchored regex over the number fields joined by commas
    # (none can hold a comma once parsed as plain digits), one decimal
    # comparison per field, one regex per address.
    any_empty = F.greatest(*[f[n].isNull() for n in FLOW_NAMES])
    numbers = F.concat_ws(",", *[f[n] for n in NUMBER_FIELDS])
    not_number = ~numbers.rlike(r"^[0-9]+(,[0-9]+){%d}$" % (len(NUMBER_FIELDS) - 1))
    out_of_range = F.greatest(*[_too_large(f[n], upper_bound(n)) for n in NUMBER_FIELDS])
    bad_ip = ~(f["ip_string1"].rlike(_IPV4) & f["ip_string2"].rlike(_IPV4))
    reason = (F.when(F.col("_n") != 27, "field_count")
              .when(any_empty, "empty_field")
              .when(not_number, "not_a_number")
              .when(out_of_range, "out_of_range")
              .when(bad_ip, "bad_ip"))
    return data.select("file_name", "line_no", "line", reason.alias("reason"))
