"""Column expressions: line splitting, topic and hour keys, normalisation."""

from searchboard.functions.lines import (
    DEFAULT_HOUR,
    LEADER_TOPIC_WIDTH,
    LINE_WIDTH,
    MIN_TOPIC_FIELDS,
    TIME_STRIP_CHARS,
    decode_value,
    field,
    field_count,
    hour_key_v1,
    hour_key_v2,
    hour_weight_v2,
    is_default_width,
    normalized_topic,
    small_int,
    split_fields,
    topic_key,
    trimmed_time,
)

__all__ = [
    "DEFAULT_HOUR",
    "LEADER_TOPIC_WIDTH",
    "LINE_WIDTH",
    "MIN_TOPIC_FIELDS",
    "TIME_STRIP_CHARS",
    "decode_value",
    "field",
    "field_count",
    "hour_key_v1",
    "hour_key_v2",
    "hour_weight_v2",
    "is_default_width",
    "normalized_topic",
    "small_int",
    "split_fields",
    "topic_key",
    "trimmed_time",
]
