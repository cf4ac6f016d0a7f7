"""DuckDB SQL fragments for the reference queries that define each plan's expected output."""

VALID_TIME_RANGE = "BETWEEN -2208988800000 AND 253402300799999"
IS_HOT = "coalesce(temperature > 60.5 AND NOT isnan(temperature), false)"
ROUTE = f"CASE WHEN {IS_HOT} THEN 'hot' ELSE 'normal' END"
IS_LISTED = "coalesce(id IN (SELECT id FROM filter_id WHERE id IS NOT NULL), false)"

_FIELD_PATTERN = r"(?:''(?:[^'']|'''')*''|[^'' \r\n][^ \r\n]*|)"


def floor_to(value: str, step: int) -> str:
    return f"({value} - (({value}) % {step} + {step}) % {step})"


def day(ms: str) -> str:
    return f"strftime(epoch_ms(CASE WHEN {ms} {VALID_TIME_RANGE} THEN CAST({ms} AS BIGINT) END), '%Y%m%d')"


def try_cast_integer(text: str, data_type: str = "BIGINT") -> str:
    return f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS {data_type}) END)"


def is_one_line(text: str) -> str:
    return rf"NOT regexp_matches({text}, '[\r\n]')"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def format_double(value: str) -> str:
    """Build SQL that formats a double like the JVM, starting from DuckDB's shortest representation."""
    abs_text = f"CAST(abs({value}) AS VARCHAR)"
    digits = f"trim(replace(split_part({abs_text}, 'e', 1), '.', ''), '0')"
    scientific = f"CASE WHEN contains({abs_text}, 'e') THEN {abs_text} ELSE printf('%.17e', {value}) END"
    return f"""CASE
        WHEN {value} IS NULL THEN 'null'
        WHEN isnan({value}) THEN 'NaN'
        WHEN isinf({value}) THEN if({value} > 0, 'Infinity', '-Infinity')
        WHEN {value} = 0 OR abs({value}) >= 0.001 AND abs({value}) < 1e7 THEN CAST({value} AS VARCHAR)
        ELSE concat(if({value} < 0, '-', ''), {digits}[1], '.', coalesce(nullif({digits}[2:], ''), '0'),
                    'E', CAST(split_part({scientific}, 'e', 2) AS INTEGER))
    END"""


def strip_terminator(table: str) -> str:
    return rf"(SELECT * REPLACE (regexp_replace(value, '\r\n\z', '') AS value) FROM {table})"


def dated_lines(lines: str, separator: str = " ", position: int = 1) -> str:
    """Build a subquery of ``lines`` with a valid timestamp in the given token, adding ``time_ms`` and ``own_day``."""
    time_ms = try_cast_integer(f"split_part(value, '{separator}', {position})")
    return f"""(
        SELECT *, {day("time_ms")} AS own_day FROM (SELECT *, {time_ms} AS time_ms FROM {lines})
        WHERE time_ms {VALID_TIME_RANGE} AND {is_one_line("value")})"""


def split_messages(messages: str) -> str:
    """Build a subquery that parses ``messages`` into ``text``, raw ``fields`` and the first five unquoted values."""
    return rf"""(
        SELECT *, {_unquote_field(1)} AS timestamp, {_unquote_field(2)} AS record1, {_unquote_field(3)} AS record2,
               {_unquote_field(4)} AS record3, {_unquote_field(5)} AS record4
        FROM (SELECT *, CASE WHEN regexp_full_match(text || ' ', '(?:{_FIELD_PATTERN} )+')
                             THEN regexp_extract_all(text || ' ', '({_FIELD_PATTERN}) ', 1) END AS fields
              FROM (SELECT *, regexp_replace(value, '\r\n\z', '') AS text FROM {messages})))"""


def _unquote_field(position: int) -> str:
    field = f"fields[{position}]"
    return (
        f"if(starts_with({field}, ''''), replace({field}[2:-2], '''''', ''''), {field})"
    )


COMMA_LINE = f"concat_ws(',', coalesce(id, 'null'), {format_double('temperature')}, coalesce(timestamp::VARCHAR, 'null'))"
RECORD_LINE = f"""concat('SensorReading(', coalesce(id, 'null'), ',', coalesce(timestamp::VARCHAR, 'null'), ',',
    {format_double("temperature")}, ')')"""

DATED_READINGS = f"(SELECT *, {day('timestamp')} AS dt FROM readings WHERE timestamp {VALID_TIME_RANGE})"
PRINTABLE_READINGS = (
    f"(SELECT * FROM {DATED_READINGS} WHERE id IS NULL OR {is_one_line('id')})"
)
MEASURED_READINGS = (
    "(SELECT * FROM readings WHERE id IS NOT NULL AND isfinite(temperature))"
)
COMPLETE_READINGS = (
    f"(SELECT * FROM {DATED_READINGS} WHERE id IS NOT NULL AND isfinite(temperature))"
)
PLAUSIBLE_READINGS = """(
    SELECT * FROM readings
    WHERE id IS NOT NULL AND temperature BETWEEN -100 AND 200 AND abs(timestamp::HUGEINT - arrived_ms) <= 604800000)"""

LOG_LINES = strip_terminator("log_messages")
VALID_LOG_LINES = dated_lines(LOG_LINES)
LANDED_LINES = f"(SELECT * FROM landed_log WHERE {is_one_line('value')} AND regexp_full_match(dt, '[0-9]{{8}}'))"

SPLIT_MESSAGES = split_messages("log_messages")
RECORDS = f"(SELECT timestamp, record1, record2, record3, record4 FROM {SPLIT_MESSAGES} WHERE len(fields) = 5)"
AD_EVENTS = f"""(
    SELECT *, {day("time_ms")} AS dt
    FROM (SELECT topic_partition, msg_offset, {try_cast_integer("timestamp")} AS time_ms,
                 record1 AS ad, record2 AS slot, record3 AS client, record4 AS action
          FROM {SPLIT_MESSAGES} WHERE len(fields) = 5)
    WHERE time_ms {VALID_TIME_RANGE})"""
CLIENT_EVENTS = f"(SELECT * FROM {AD_EVENTS} WHERE client <> '')"
