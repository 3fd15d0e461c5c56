"""Column expressions for review votes and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    instr,
    lit,
    octet_length,
    struct,
    when,
    year,
)

from shelfwise.functions.text import full_match

VOTE_PAIR_PATTERN = r"\[[0-9]{1,9}, [0-9]{1,9}\]"

# Unix timestamps of the first second of year 1 and the last second of year 9999, in UTC.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799
SECONDS_PER_DAY = 86_400

# Cutoff timestamp for jobs that compare earlier and later reviews.
START_OF_2018 = 1_514_764_800


def vote_pair(helpful: Column) -> Column:
    """Parse text like ``[2, 3]`` as ``struct<helpful_votes, total_votes>``; null for any other format."""
    comma_pos = instr(helpful, ",")
    length = octet_length(helpful)
    votes = struct(
        helpful.substr(lit(2), comma_pos - 2).try_cast("bigint").alias("helpful_votes"),
        helpful.substr(comma_pos + 2, length - comma_pos - 2)
        .try_cast("bigint")
        .alias("total_votes"),
    )
    return when(full_match(helpful, VOTE_PAIR_PATTERN), votes)


def format_vote_pair(votes: Column) -> Column:
    """Format a vote struct as text, the inverse of ``vote_pair``. Null input returns null."""
    return concat(
        lit("["), votes["helpful_votes"], lit(", "), votes["total_votes"], lit("]")
    )


def utc_year(epoch_seconds: Column) -> Column:
    """Return the UTC year, or null outside years 1 to 9999 (e.g. for a timestamp in milliseconds)."""
    epoch_day = floor(
        when(epoch_seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), epoch_seconds)
        / SECONDS_PER_DAY
    )
    return year(date_from_unix_date(epoch_day.cast("int")))
