"""Column cleaners: text of landed pages and drafts to typed values.

All are native Spark expressions, so they run inside whole-stage codegen and
never call Python. Casts are guarded by a pattern and ``try_cast`` because
ANSI mode raises on a bad cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks as Python's str.splitlines() knows them.
_LINE_BREAK = r"\r\n|[\n\r\u000b\u000c\u001c\u001d\u001e\u0085\u2028\u2029]"
# Leading or trailing white space, Unicode-aware (Spark's trim only drops spaces).
_OUTER_SPACE = r"(?U)^\s+|\s+$"
_DIGITS = r"^[0-9]+\z"
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"

# Day formats of listing pages, tried in order.
LISTING_DATE_FORMATS = ["MMM d, yyyy", "MMMM d, yyyy", "yyyy-MM-dd"]
# Minute formats of detail pages, tried in order.
DETAIL_DATE_FORMATS = ["MMMM d yyyy h:mm a", "yyyy-MM-dd HH:mm:ss"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip(col: Column | str) -> Column:
    """Remove leading and trailing white space, newlines and tabs included."""
    return F.regexp_replace(_c(col), _OUTER_SPACE, "")


def lines(col: Column | str) -> Column:
    """Stripped, non-blank lines of a text block, as an array."""
    parts = F.transform(F.split(_c(col), _LINE_BREAK), strip)
    return F.filter(parts, lambda x: x != "")


def first_line(col: Column | str) -> Column:
    """First line of the stripped text, itself stripped; NULL for NULL."""
    return strip(F.get(F.split(strip(col), _LINE_BREAK), 0))


def _guarded_long(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast("long"))


def cpu_model_of(model_text: Column | str) -> Column:
    return F.get(lines(model_text), 0)


def frequency_of(model_text: Column | str) -> Column:
    return F.get(lines(model_text), 1)


def cores_of(model_text: Column | str) -> Column:
    """Core count from the third line, which must mention 'core'."""
    third = F.get(lines(model_text), 2)
    bare = third
    for token in ["(", "cores", "core", ")"]:
        bare = F.replace(bare, F.lit(token), F.lit(""))
    bare = strip(bare)
    return F.when(third.contains("core"), _guarded_long(bare, _SIGNED_DIGITS))


def split_cpu_info(model_text: Column | str) -> dict[str, Column]:
    """Model name, frequency text and core count of a listing model block.

    The split is positional: line 1 is the model, line 2 the frequency (so a
    missing frequency line shifts the core text into it) and line 3 the cores.
    """
    return {
        "cpu_model": cpu_model_of(model_text),
        "frequency": frequency_of(model_text),
        "cores": cores_of(model_text),
    }


def result_score(text: Column | str) -> Column:
    """Listing score rule: digits only after removing commas, else NULL."""
    bare = F.replace(strip(text), F.lit(","), F.lit(""))
    return _guarded_long(bare, _DIGITS)


def detail_number(text: Column | str) -> Column:
    """Detail rule for views and scores: an optionally signed integer, else NULL."""
    bare = strip(F.replace(_c(text), F.lit(","), F.lit("")))
    return _guarded_long(bare, _SIGNED_DIGITS)


def ranking_score(text: Column | str) -> Column:
    """Ranking score without commas and white space; NULL unless all digits."""
    bare = F.regexp_replace(_c(text), r"(?U)[\s,]", "")
    return _guarded_long(bare, _DIGITS)


def ranking_score_is_junk(text: Column | str) -> Column:
    """True when a present ranking score cell does not clean to digits."""
    bare = F.regexp_replace(_c(text), r"(?U)[\s,]", "")
    return _c(text).isNotNull() & ~bare.rlike(_DIGITS)


def result_id_from_url(href: Column | str) -> Column:
    """Integer after the last '/' of a link; NULL when absent or not digits."""
    tail = F.substring_index(_c(href), "/", -1)
    return _guarded_long(tail, _DIGITS)


def _first_timestamp(text: Column, formats: list[str]) -> Column:
    """Time of the first format that fits, read as UTC so that no clock change of the session's zone moves it."""
    parsed = F.coalesce(*[F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(f"{fmt} Z")) for fmt in formats])
    since = F.make_dt_interval(secs=F.unix_seconds(parsed).cast("decimal(18,6)"))
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + since


def listing_date(uploaded_text: Column | str) -> Column:
    """Day on the first line of a listing upload text, at midnight."""
    return _first_timestamp(first_line(uploaded_text), LISTING_DATE_FORMATS)


def listing_date_is_bad(uploaded_text: Column | str) -> Column:
    """True when the first upload line holds text that is not a date."""
    line = first_line(uploaded_text)
    return (F.coalesce(line, F.lit("")) != "") & listing_date(uploaded_text).isNull()


def detail_date(upload_date: Column | str) -> Column:
    """Detail upload time like 'December 14 2025 04:30 AM', in whole seconds."""
    return _first_timestamp(strip(upload_date), DETAIL_DATE_FORMATS)


def ranking_spec(name_text: Column | str, link_text: Column | str) -> dict[str, Column]:
    """Frequency and cores from a ranking name cell once the name is removed."""
    spec = strip(F.replace(_c(name_text), F.coalesce(_c(link_text), F.lit("")), F.lit("")))
    freq = F.regexp_extract(spec, r"[\d.]+\s*GHz", 0)
    cores = F.regexp_extract(spec, r"\((\d+) cores?\)", 1)
    return {
        "spec_text": spec,
        "frequency": F.when(freq != "", freq),
        "cores": F.when(cores != "", cores.try_cast("long")),
    }


def round_half_away(col: Column | str) -> Column:
    """Nearest whole number, halves away from zero, as a long."""
    return F.round(_c(col)).cast("long")


def _wall_clock(time: Column) -> Column:
    """A time as yyyy-MM-dd HH:mm:ss from its own fields, whatever the session's time zone."""
    return F.substring(time.cast("timestamp_ntz").cast("string"), 1, 19)


def display_text(col: Column | str, is_timestamp: bool = False) -> Column:
    """Display form of a value: plain text, NULL shown as the empty string."""
    c = _c(col)
    text = _wall_clock(c) if is_timestamp else c.cast("string")
    return F.coalesce(text, F.lit(""))


def utc8_stamp(as_of_utc: Column) -> Column:
    """A UTC wall-clock time shown at UTC+8 as yyyy-MM-dd HH:mm:ss."""
    local = F.convert_timezone(F.lit("UTC"), F.lit("+08:00"), as_of_utc.cast("timestamp_ntz"))
    return _wall_clock(local)


# Reference SQL (DuckDB) of the cleaners applied to whole tables. DuckDB's
# \s covers ASCII white space only, which is all the landed text uses.

_TRIM = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"
_LINES = ("list_filter(list_transform(regexp_split_to_array({0}, '\\r\\n|[\\n\\r\\x0b\\x0c\\x1c\\x1d\\x1e"
          "\\x{{85}}\\x{{2028}}\\x{{2029}}]'), lambda x: " + _TRIM.format("x") + "), lambda x: x <> '')")
_ENTRY_KEYS_SQL = "crawl_id, search_term, page_no, position"


def _digits_sql(text: str, signed: bool) -> str:
    pattern = "[+-]?[0-9]+" if signed else "[0-9]+"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS BIGINT) END"


def detail_number_sql(text: str) -> str:
    """``detail_number`` of a text expression."""
    return _digits_sql(_TRIM.format(f"replace({text}, ',', '')"), True)


def _cores_sql(lines: str) -> str:
    third = f"{lines}[3]"
    bare = _TRIM.format(f"replace(replace(replace(replace({third}, '(', ''), 'cores', ''), 'core', ''), ')', '')")
    return f"CASE WHEN contains({third}, 'core') THEN {_digits_sql(bare, True)} END"


SPLIT_CPU_INFO_SQL = f"""
SELECT {_ENTRY_KEYS_SQL}, model_text, lines[1] AS cpu_model, lines[2] AS frequency,
       {_cores_sql('lines')} AS cores
FROM (SELECT *, {_LINES.format('model_text')} AS lines FROM listing_entries) t
"""

CLEAN_RESULT_SCORES_SQL = f"""
SELECT {_ENTRY_KEYS_SQL},
       {_digits_sql("replace(" + _TRIM.format('single_core_text') + ", ',', '')", False)} AS single_core_score,
       {_digits_sql("replace(" + _TRIM.format('multi_core_text') + ", ',', '')", False)} AS multi_core_score
FROM listing_entries
"""

CLEAN_DETAIL_NUMBERS_SQL = f"""
SELECT cpu_result_id, cpu_model_id,
       {detail_number_sql("views")} AS views,
       {detail_number_sql("single_core_score")} AS single_core_score,
       {detail_number_sql("multi_core_score")} AS multi_core_score
FROM detail_drafts
"""

RESULT_ID_FROM_URL_SQL = f"""
SELECT {_ENTRY_KEYS_SQL}, href, {_digits_sql("regexp_extract(href, '[^/]*$')", False)} AS cpu_result_id
FROM listing_entries
"""

PARSE_LISTING_DATES_SQL = f"""
SELECT {_ENTRY_KEYS_SQL}, uploaded_text,
       CAST(try_strptime({_LINES.format(_TRIM.format('uploaded_text'))}[1],
                         ['%b %d, %Y', '%B %d, %Y', '%Y-%m-%d']) AS TIMESTAMP) AS uploaded
FROM listing_entries
"""

PARSE_DETAIL_DATES_SQL = f"""
SELECT cpu_result_id, cpu_model_id, upload_date AS upload_date_text,
       CAST(try_strptime({_TRIM.format('upload_date')},
                         ['%B %d %Y %I:%M %p', '%Y-%m-%d %H:%M:%S']) AS TIMESTAMP) AS upload_date
FROM detail_drafts
"""
