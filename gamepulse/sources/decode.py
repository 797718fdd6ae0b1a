"""Payload decoding: typed rows for well-formed messages, a reason for every other one.

Payloads are parsed once into Spark's VARIANT type, which keeps JSON value
types, so "a string", "a JSON integer" and "absent or null" can be told apart
exactly, all inside the JVM.  ``with_presence_fields`` / ``with_achievement_fields``
add the parsed columns plus ``reason`` (null when the message is valid); the
``decode_*`` and ``*_quarantine`` functions split on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted instant form: date, 'T', time, optional 1-9 digit fraction, final 'Z'.
ISO_INSTANT_Z = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"

PRESENCE_COLUMNS = ["kafka_partition", "kafka_offset", "record_ts", "record_key",
                    "event_ts", "userid", "state", "titleid", "titlename"]

ACHIEVEMENT_TEXT_FIELDS = ["date", "gamername", "name", "description", "icon", "contentname",
                           "contentimage", "platform", "raritycategory"]
ACHIEVEMENT_COLUMNS = ["kafka_partition", "kafka_offset", "record_ts", "gamertag", "gamerscore",
                       "date", "gamername", "name", "description", "icon", "contentname",
                       "contentimage", "platform", "rarityscore", "raritycategory"]

QUARANTINE_COLUMNS = ["kafka_partition", "kafka_offset", "record_ts", "payload", "reason"]

_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# JSON white space, which may surround a payload.
_JSON_SPACE = " \t\r\n"


def with_json_object(df: DataFrame, text: str) -> DataFrame:
    """Adds ``_v`` (VARIANT): the JSON object that column ``text`` holds, or null for any other text.

    The parser ignores what follows the first value.  Nothing can follow an object whose text has its only closing
    brace at the end.  Any other text is wrapped in an array with an end mark, which only parses to the mark when
    nothing else follows.  The mark is the text's own digest, as no text can hold that.  Of a repeated field name the
    last value counts; the parser takes that from the session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    starts = F.ltrim(F.col(text), F.lit(_JSON_SPACE)).startswith("{")
    flat = starts & (F.substring_index(F.col(text), "}", 1) == F.expr(f"left(`{text}`, length(`{text}`) - 1)")) & F.col(text).endswith("}")
    mark = F.sha2(F.col(text), 256)
    marked = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(',"'), mark, F.lit('"]')))
    whole = (F.expr("try_variant_get(_marked, '$[1]', 'string')") == mark) & F.expr("variant_get(_marked, '$[2]') is null")
    return (df.withColumn("_flat", flat).withColumn("_marked", F.when(starts & ~F.col("_flat"), marked))
            .withColumn("_v", F.when(F.col("_flat"), F.try_parse_json(F.col(text))).when(whole, F.expr("variant_get(_marked, '$[0]')")))
            .drop("_flat", "_marked"))


def _parsed(log: DataFrame, fields) -> DataFrame:
    """Parses the payload once and pulls out each top-level field once, with its JSON type.

    Adds ``_obj`` (payload is a JSON object), and per field ``_<f>`` (its VARIANT
    value) and ``_<f>_t`` (NULL when absent, 'VOID' for JSON null, 'STRING',
    'BIGINT', ...).  Each step is its own projection, so the later steps read
    columns instead of re-extracting.
    """
    v = with_json_object(log, "payload")
    v = v.select("*", F.col("_v").isNotNull().alias("_obj"),
                 *[F.expr(f"variant_get(_v, '$.{f}')").alias(f"_{f}") for f in fields]).drop("_v")
    return v.select("*", *[F.expr(f"schema_of_variant(_{f})").alias(f"_{f}_t") for f in fields])


def _string(name: str) -> Column:
    """The field's text when it is a JSON string, else null."""
    return F.when(F.col(f"_{name}_t") == "STRING", F.expr(f"variant_get(_{name}, '$', 'string')"))


def _absent_or_null(name: str) -> Column:
    t = F.col(f"_{name}_t")
    return t.isNull() | (t == "VOID")


def _non_string(name: str) -> Column:
    t = F.col(f"_{name}_t")
    return t.isNotNull() & (t != "VOID") & (t != "STRING")


def _int32(name: str) -> Column:
    """A JSON integer, or a string of decimal digits, within 32-bit range; else null."""
    t = F.col(f"_{name}_t")
    text = F.expr(f"variant_get(_{name}, '$', 'string')")
    as_long = (F.when(t.isin(*_INT_TYPES), F.expr(f"try_variant_get(_{name}, '$', 'bigint')"))
               .when((t == "STRING") & text.rlike(r"^[0-9]+\z"), F.expr(f"try_cast(variant_get(_{name}, '$', 'string') as bigint)")))
    return F.when(as_long.between(-2_147_483_648, 2_147_483_647), as_long.cast("int"))


def _envelope_reason(payload: Column) -> Column:
    other = F.when(payload.isNull(), F.lit("null_payload")).when(payload.rlike(r"^\s*$"), F.lit("empty_payload"))
    return F.when(~F.col("_obj"), other.otherwise(F.lit("malformed_json")))


def _drop_work(df: DataFrame) -> DataFrame:
    """Keeps the output columns, emitted through a one-row generator.

    A filter on ``reason`` would otherwise be pushed below these projections with
    every column replaced by its defining expression, parsing the payload once
    per reference.  Filters cannot move below a generator's own output, so the
    parse stays shared by all columns.
    """
    keep = [c for c in df.columns if not c.startswith("_")]
    return df.select(F.inline(F.array(F.struct(*keep))))


PRESENCE_FIELDS = ("date", "userid", "state", "titleid", "titlename")
ACHIEVEMENT_FIELDS = ("gamertag", "gamerscore", "rarityscore") + tuple(ACHIEVEMENT_TEXT_FIELDS)


def with_presence_fields(log: DataFrame) -> DataFrame:
    """Adds event_ts, userid, state, titleid, titlename and reason to a presence log."""
    df = _parsed(log, PRESENCE_FIELDS)
    date_txt = _string("date")
    event_ts = F.when(date_txt.rlike(ISO_INSTANT_Z), F.expr("try_cast(variant_get(_date, '$', 'string') as timestamp)"))
    df = df.select("*", event_ts.alias("event_ts"), _string("userid").alias("userid"), _string("state").alias("state"),
                   _string("titleid").alias("titleid"), _string("titlename").alias("titlename"))
    reason = (_envelope_reason(F.col("payload"))
              .when(_absent_or_null("date"), F.lit("missing_date"))
              .when(F.col("event_ts").isNull(), F.lit("bad_date"))
              .when(_absent_or_null("userid") | (F.col("userid") == ""), F.lit("missing_userid"))
              .when(_non_string("userid") | _non_string("state") | _non_string("titleid")
                    | _non_string("titlename"), F.lit("bad_field")))
    return _drop_work(df.select("*", reason.alias("reason")))


def with_achievement_fields(log: DataFrame) -> DataFrame:
    """Adds the achievement fields and reason to an achievement log."""
    df = _parsed(log, ACHIEVEMENT_FIELDS)
    reason = (_envelope_reason(F.col("payload"))
              .when(F.col("_gamertag_t").isNull() | (F.col("_gamertag_t") != "STRING"), F.lit("missing_gamertag")))
    out = df.select("*", _string("gamertag").alias("gamertag"), _int32("gamerscore").alias("gamerscore"),
                    _int32("rarityscore").alias("rarityscore"),
                    *[_string(n).alias(n) for n in ACHIEVEMENT_TEXT_FIELDS], reason.alias("reason"))
    return _drop_work(out)


def _repaired(log: DataFrame, fields, repairs: dict[str, Column]) -> DataFrame:
    """The log with each payload that is a JSON object written anew from ``fields``, with ``repairs`` in place of some."""
    parsed = _parsed(log, fields)
    values = [repairs[f].alias(f) if f in repairs else F.col(f"_{f}").alias(f) for f in fields]
    payload = F.when(F.col("_obj"), F.to_json(F.struct(*values))).otherwise(F.col("payload"))
    return _drop_work(parsed.withColumn("payload", payload))


def _or_record_key(name: str, lacking: Column) -> Column:
    """The field as it is, or the message's record key if the field is ``lacking`` and the key says something."""
    return F.when(lacking & (F.col("record_key") != ""), F.col("record_key").cast("variant")).otherwise(F.col(f"_{name}"))


def repair_presence(log: DataFrame) -> DataFrame:
    """Presence messages with a missing user id taken from the record key and a date without zone read as UTC."""
    zoned = F.concat(_string("date"), F.lit("Z"))
    date = F.when(zoned.rlike(ISO_INSTANT_Z), zoned.cast("variant")).otherwise(F.col("_date"))
    user = _or_record_key("userid", _absent_or_null("userid") | F.coalesce(_string("userid") == "", F.lit(False)))
    return _repaired(log, PRESENCE_FIELDS, {"date": date, "userid": user})


def repair_achievements(log: DataFrame) -> DataFrame:
    """Achievement messages with a missing gamertag taken from the record key."""
    return _repaired(log, ACHIEVEMENT_FIELDS, {"gamertag": _or_record_key("gamertag", _absent_or_null("gamertag"))})


def decode_presence(log: DataFrame) -> DataFrame:
    """Valid presence messages as typed rows (copies of a message are kept; see distinct_messages)."""
    return with_presence_fields(log).where(F.col("reason").isNull()).select(*PRESENCE_COLUMNS)


def presence_quarantine(log: DataFrame) -> DataFrame:
    """Presence messages that cannot be decoded, with the first reason that applies."""
    return with_presence_fields(log).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def decode_achievements(log: DataFrame) -> DataFrame:
    """Valid achievement messages (a JSON object naming a string gamertag) as typed rows."""
    return with_achievement_fields(log).where(F.col("reason").isNull()).select(*ACHIEVEMENT_COLUMNS)


def achievement_quarantine(log: DataFrame) -> DataFrame:
    """Achievement messages that cannot be decoded or name no gamertag, with the reason."""
    return with_achievement_fields(log).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
