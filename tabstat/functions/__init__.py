"""Column-level helpers built only from ``pyspark.sql.functions``."""

from tabstat.functions.columns import (
    EPOCH,
    event_date,
    event_hour,
    event_time,
    hash_fraction,
    is_present,
    keyed_part,
    parse_decimal_text,
    present_or_null,
    strip_ws,
    normalise_code,
)
