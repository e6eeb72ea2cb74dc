"""Event-time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchup_features.functions._columns import as_column


# The usual form, which Spark reads as it is.
USUAL = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
# A calendar, ordinal or week date, with or without separators, and maybe a time of day and its zone.
ISO_8601 = (r"^(\d{4})(-?)(?:(\d{2})\2(\d{2})|(\d{3})|W(\d{2})\2([1-7]))"
            r"(?:T(\d{2})(?:(:?)(\d{2})(?:\9(\d{2}))?)?(?:[.,](\d+))?(Z|[+-]\d{2}(?::?\d{2})?)?)?\z")
PARTS = ["year", "dash", "month", "day", "day_of_year", "week", "weekday", "hour", "colon", "minute", "second", "fraction",
         "zone"]


def _from_parts(part: Column) -> Column:
    """The instant that the parts of an ISO-8601 text denote, NULL if there is none."""
    has = {name: part[name] != "" for name in PARTS}
    number = {name: F.coalesce(part[name].try_cast("int"), F.lit(0)) for name in PARTS}

    january = lambda day: F.try_to_date(F.concat(part["year"], F.lit(f"-01-{day}")), "yyyy-MM-dd")
    ordinal = F.date_add(january("01"), number["day_of_year"] - 1)
    # The week with the fourth of January is the first one; it begins on a Monday.
    week = F.date_add(january("04"), 7 * (number["week"] - 1) + number["weekday"] - 1 - F.weekday(january("04")))
    day = (F.when(has["month"], F.concat_ws("-", part["year"], part["month"], part["day"]))
           .when(has["day_of_year"] & (F.date_format(ordinal, "yyyy") == part["year"]) & (number["day_of_year"] > 0),
                 ordinal.cast("string"))
           .when(has["week"] & (F.weekofyear(week) == number["week"]), week.cast("string")))

    # 24:00 is the end of the day. A decimal fraction belongs to the smallest unit that is given.
    midnight = (number["hour"] == 24) & (number["minute"] == 0) & (number["second"] == 0) & (number["fraction"] == 0)
    clock = F.concat_ws(":", F.when(midnight, "00").when(has["hour"], part["hour"]).otherwise("00"),
                        *[F.when(has[unit], part[unit]).otherwise("00") for unit in ("minute", "second")])
    zone = F.regexp_replace(F.regexp_replace(part["zone"], r"^(.\d{2})(\d{2})$", "$1:$2"), r"^([+-]\d{2})$", "$1:00")
    unit = F.when(has["second"], 1).when(has["minute"], 60).otherwise(3600)
    fraction = F.coalesce(F.concat(F.lit("0."), part["fraction"]).try_cast("double"), F.lit(0.0))
    micros = F.when(midnight, F.lit(86_400_000_000)).otherwise(F.floor(fraction * unit * 1e6 + 1e-3))
    started = F.try_to_timestamp(F.concat(day, F.lit("T"), clock, zone))
    unmixed = ~has["minute"] | (has["dash"] == has["colon"])
    return F.when(unmixed, F.timestamp_micros(F.unix_micros(started) + micros))


def try_event_time(text: Column | str) -> Column:
    """The instant that ISO-8601 text denotes; NULL for NULL, empty and malformed text."""
    raw = as_column(text)
    parts = F.struct(*[F.regexp_extract(raw, ISO_8601, i).alias(name) for i, name in enumerate(PARTS, 1)])
    # The one-element array binds the parts once, so that no pattern is matched for every use of a part.
    other = F.element_at(F.transform(F.array(parts), _from_parts), 1)
    return F.when(raw.rlike(USUAL), F.try_to_timestamp(raw)).when(raw.rlike(ISO_8601), other)


def is_malformed(text: Column | str) -> Column:
    """Whether text is neither missing nor an ISO-8601 time."""
    raw = as_column(text)
    return raw.isNotNull() & (raw != F.lit("")) & try_event_time(raw).isNull()


def parse_event_time(text: Column | str) -> Column:
    """Parse ISO-8601 text into a timestamp. 'Z' or a numeric offset gives the zone, else the session's zone holds.

    The text is a whole date (calendar, week or day of the year), maybe with a time of day, in the notation with
    separators or without. NULL and empty text give NULL. Any other text fails the query instead of silently turning
    into NULL, whatever the session's ANSI setting, because a game with an unknown time would otherwise be treated as
    the most recent one.
    """
    raw = as_column(text)
    return F.when(is_malformed(raw), F.raise_error(F.concat(F.lit("malformed event time: "), raw)).cast("timestamp")
                  ).otherwise(try_event_time(raw))


def nulls_last_order(ts: Column | str) -> list[Column]:
    """Sort keys that put missing times after every known time."""
    t = as_column(ts)
    return [t.isNull(), t]
