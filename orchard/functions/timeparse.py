"""Parsing of till time text.

Tills write ``yyyy/M/d 上午 hh:mm:ss`` (morning) or ``yyyy/M/d 下午 hh:mm:ss``
(afternoon) on a 12-hour clock, and some write ``yyyy/M/d HH:mm:ss`` on a
24-hour clock. Month, day and hour take one or two digits. With a marker the
hour must be 1..12: 上午 12 is midnight hour 0, 下午 h is h + 12 except 下午 12,
which is noon. Anything else, including impossible dates, parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two clock markers: morning (AM) and afternoon (PM).
MORNING = "上午"
AFTERNOON = "下午"

TILL_TIME_PATTERN = (
    r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) "
    rf"(?:({MORNING}|{AFTERNOON}) )?"
    r"([0-9]{1,2}):([0-9]{2}):([0-9]{2})\z"
)


def parse_till_time(text: Column | str) -> Column:
    """Zoneless timestamp of a till time string, or null when unparseable."""
    s = F.col(text) if isinstance(text, str) else text

    def read(parts: Column) -> Column:
        """Time from year, month, day, a marker on 12-hour clocks, hour, minute and second."""
        year, month, day = (parts[i].cast("int") for i in range(3))
        hour, minute, second = (F.element_at(parts, i).cast("int") for i in (-3, -2, -1))
        hour24 = (
            F.when(F.size(parts) == 6, hour)
            .when((hour >= 1) & (hour <= 12),
                  (hour % 12) + F.when(parts[3] == AFTERNOON, 12).otherwise(0))
        )
        ts = F.try_make_timestamp_ntz(year, month, day, hour24, minute, second.cast("decimal(16,6)"))
        return F.when((minute < 60) & (second < 60), ts)

    # the pattern is matched and the text split once per row; the lambda gives the parts a name
    parts = F.split(F.translate(s, "/:", "  "), " ")
    return F.when(s.rlike(TILL_TIME_PATTERN), F.transform(F.array(parts), read)[0])
