"""Column expressions for tab-separated search-log lines.

A search-log line holds six tab-separated fields::

    HH:mm:ss  user id  [topic]  result rank  click order  url

The rules below are the ones the live jobs apply, kept exactly so that batch
backfills and streams give the same keys:

* Fields come from splitting on every tab after all trailing tabs are removed,
  so an empty last field yields a five-field line and extra trailing tabs
  still yield six. Quote characters are plain text.
* The topic job keys a line by its third field, verbatim, and needs at least
  three fields.
* The first-generation hour key is the raw text before the first ``:`` of the
  time field, with no trimming and no width check.
* The second-generation hour key sends lines that are not exactly six fields
  wide to ``default`` with weight 0; otherwise it strips characters U+0000 to
  U+0020 from both ends of the time field, takes the text before the first
  ``:`` and keeps its last two characters.

Every function returns a Spark ``Column``; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"
LINE_WIDTH = 6
MIN_TOPIC_FIELDS = 3
DEFAULT_HOUR = "default"
# Characters that the second-generation hour key strips from both ends of the
# time field: every code point from U+0000 to U+0020.
TIME_STRIP_CHARS = "".join(chr(code) for code in range(0x21))
# Stored leaderboard column width, in characters.
LEADER_TOPIC_WIDTH = 200


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_value(value: Column | str = "value") -> Column:
    """A broker record's value bytes as a UTF-8 string; NULL stays NULL."""
    return _col(value).cast("string")


def trimmed_line(line: Column | str = "line") -> Column:
    """The line with all trailing tabs removed; fields are what lies between its tabs."""
    return F.rtrim(_col(line), F.lit(TAB))


def split_fields(line: Column | str = "line") -> Column:
    """All fields of the line as an array: trailing tabs removed, split on every tab."""
    return F.split(trimmed_line(line), TAB, -1)


def field_count(line: Column | str = "line") -> Column:
    """Number of fields; an empty line has one, a NULL line NULL."""
    return F.array_size(split_fields(line))


def field(line: Column | str, position: int) -> Column:
    """Field ``position`` (from 1) of the line, NULL when the line is shorter.

    Within one projection Spark splits each line once, however many fields
    and counts are taken from it.
    """
    return F.get(split_fields(line), position - 1)


def topic_key(line: Column | str = "line") -> Column:
    """Third field verbatim when there are at least three fields, else NULL."""
    return field(line, MIN_TOPIC_FIELDS)


def hour_key_v1(line: Column | str = "line") -> Column:
    """First-generation hour key: raw text before the first ':' of field 1.

    NULL when the line is NULL or field 1 has no ':'.
    """
    time_field = field(line, 1)
    return F.when(F.instr(time_field, ":") > 0, F.substring_index(time_field, ":", 1))


def trimmed_time(line: Column | str = "line") -> Column:
    """Field 1 with characters U+0000 to U+0020 stripped from both ends."""
    return F.trim(field(line, 1), F.lit(TIME_STRIP_CHARS))


def hour_key_v2(line: Column | str = "line") -> Column:
    """Second-generation hour key, or NULL for a rejected line.

    ``default`` for a non-NULL line without exactly six fields; otherwise the
    last two characters of the trimmed time field's text before its first
    ':'. Lines whose trimmed time field has no ':' are rejected.
    """
    t = trimmed_time(line)
    return (
        F.when(field_count(line) != LINE_WIDTH, F.lit(DEFAULT_HOUR))
        .when(F.instr(t, ":") > 0, F.right(F.substring_index(t, ":", 1), F.lit(2)))
    )


def hour_weight_v2(line: Column | str = "line") -> Column:
    """Weight of a line under the second-generation key: 1, 0 for 'default', NULL if rejected."""
    return (
        F.when(field_count(line) != LINE_WIDTH, F.lit(0))
        .when(F.instr(trimmed_time(line), ":") > 0, F.lit(1))
    )


def is_default_width(line: Column | str = "line") -> Column:
    """True when the line does not have exactly six fields (NULL for a NULL line)."""
    return field_count(line) != LINE_WIDTH


def event_time(line: Column | str, received: Column | str) -> Column:
    """When a line was logged: the last moment up to ``received`` with the UTC clock time of field 1.

    Text before the clock time (a date, a byte order mark) is passed over.
    Without a valid H:mm:ss or HH:mm:ss the record's own time is used.
    """
    clock = F.regexp_extract(trimmed_time(line), r"(?s)^(?:.*[ \uFEFF])?(.*)\z", 1)
    parts = F.split(clock, ":")
    hour, minute, second = (F.get(parts, F.lit(i)).try_cast("bigint") for i in range(3))
    since = F.pmod(F.unix_micros(_col(received)) - ((hour * 60 + minute) * 60 + second) * 1_000_000, F.lit(86_400_000_000))
    valid = clock.rlike(r"^([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    return F.when(valid, F.timestamp_micros(F.unix_micros(_col(received)) - since)).otherwise(_col(received))


def small_int(text: Column) -> Column:
    """A field as a 32-bit integer: optional sign and ASCII digits after trimming spaces.

    Anything else, or a value out of range, gives NULL.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+\z"), trimmed.try_cast("int"))


def normalized_topic(topic: Column | str = "topic") -> Column:
    """Fold a raw topic so that spelling variants of one topic meet.

    Surrounding white space is removed; one pair of enclosing brackets is
    dropped and the white space just inside them removed too; inner runs of
    white space become one space; letters are lower-cased. White space means
    the Unicode White_Space property.
    """
    edges = r"(?U)^\s+|\s+\z"
    stripped = F.regexp_replace(_col(topic), edges, "")
    width = F.length(stripped)
    bracketed = stripped.startswith("[") & stripped.endswith("]") & (width >= 2)
    unbracketed = F.when(
        bracketed, F.regexp_replace(stripped.substr(F.lit(2), width - 2), edges, "")
    ).otherwise(stripped)
    return F.lower(F.regexp_replace(unbracketed, r"(?U)\s+", " "))
