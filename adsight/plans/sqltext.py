"""Shared fragments of the reference SQL (DuckDB dialect) that the tests compare jobs with.

Each fragment restates a rule independently of the DataFrame code: blank
text by a whitespace regex, geohash cells by a per-bit list comprehension,
keyword length by counting supplementary characters.
"""

from __future__ import annotations

from adsight.schema import EVENT_COLUMNS, ID_COLUMNS, OTHER, UNKNOWN

# A character that is not JVM whitespace, as an RE2 class.
NON_WS_RE = r"[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]"


def nb(c: str) -> str:
    """SQL: the text is not blank."""
    return f"({c} IS NOT NULL AND regexp_matches({c}, '{NON_WS_RE}'))"


def ids_list() -> str:
    items = ", ".join(f"CASE WHEN {nb(c)} THEN '{p}: ' || {c} END" for c, p in ID_COLUMNS)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


def primary_id() -> str:
    return "coalesce(" + ", ".join(f"CASE WHEN {nb(c)} THEN '{p}: ' || {c} END" for c, p in ID_COLUMNS) + ")"


def has_id() -> str:
    return "(" + " OR ".join(nb(c) for c, _ in ID_COLUMNS) + ")"


_BILLED_WIN = "iseffective = 1 AND isbilling = 1 AND iswin = 1"
MEASURE_CONDITIONS = [
    ("raw_requests", "requestmode = 1 AND processnode >= 1"),
    ("valid_requests", "requestmode = 1 AND processnode >= 2"),
    ("ad_requests", "requestmode = 1 AND processnode = 3"),
    ("impressions", "requestmode = 2 AND iseffective = 1"),
    ("clicks", "requestmode = 3 AND iseffective = 1"),
    ("bids", "iseffective = 1 AND isbilling = 1 AND isbid = 1"),
    ("wins", f"{_BILLED_WIN} AND adorderid <> 0"),
]
MONEY = [("ad_spend", "winprice"), ("ad_cost", "adpayment")]


def measure_aggs() -> str:
    parts = [f"CAST(count_if({c}) AS BIGINT) AS {n}" for n, c in MEASURE_CONDITIONS]
    parts += [f"coalesce(sum(CASE WHEN {_BILLED_WIN} THEN {p} END), 0) / 1000.0 AS {n}" for n, p in MONEY]
    return ",\n  ".join(parts)


def measure_values() -> str:
    parts = [f"CAST(CASE WHEN {c} THEN 1 ELSE 0 END AS BIGINT) AS {n}" for n, c in MEASURE_CONDITIONS]
    parts += [f"CASE WHEN {_BILLED_WIN} THEN coalesce({p}, 0) ELSE 0 END / 1000.0 AS {n}" for n, p in MONEY]
    return ",\n  ".join(parts)


NETWORK_KEY = f"CASE WHEN networkmannername = '{UNKNOWN}' THEN '{OTHER}' ELSE coalesce(networkmannername, '') END"

APP_DICT = """(SELECT appid, app_name FROM (
    SELECT f[5] AS appid, f[2] AS app_name,
           row_number() OVER (PARTITION BY f[5] ORDER BY path DESC, line_no DESC) AS rn
    FROM (SELECT path, line_no, string_split(line, chr(9)) AS f FROM app_dict_lines)
    WHERE len(f) >= 5 AND f[5] <> '') WHERE rn = 1)"""


def resolved_app(events: str = "e", d: str = "d") -> str:
    return (f"CASE WHEN {events}.appname = '{OTHER}' THEN coalesce({d}.app_name, '{OTHER}') "
            f"ELSE coalesce({events}.appname, '') END")


def app_join(events: str = "e", d: str = "d") -> str:
    return f"LEFT JOIN {APP_DICT} {d} ON {events}.appname = '{OTHER}' AND {d}.appid = {events}.appid"


STOP_WORDS = "(SELECT DISTINCT word FROM stop_words)"

UTF16_LEN = "(length(w) + length(regexp_replace(w, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))"

LON = "coalesce(try_cast(long AS DOUBLE), 0)"
LAT = "coalesce(try_cast(lat AS DOUBLE), 0)"
IN_BOX = f"({LON} BETWEEN 73 AND 135 AND {LAT} BETWEEN 3 AND 54)"


def geohash(lon: str = LON, lat: str = LAT) -> str:
    """8-character geohash by per-bit interleaving of 20-bit cell indexes."""
    qx = f"CAST(least(greatest(floor(({lon} + 180) / 360 * 1048576), 0), 1048575) AS BIGINT)"
    qy = f"CAST(least(greatest(floor(({lat} + 90) / 180 * 1048576), 0), 1048575) AS BIGINT)"
    code = (f"list_sum([(((({qx}) >> b) & 1) << (2 * b + 1)) | (((({qy}) >> b) & 1) << (2 * b)) "
            f"FOR b IN range(20)])")
    alphabet = "'0123456789bcdefghjkmnpqrstuvwxyz'"
    return (f"array_to_string([substr({alphabet}, CAST(((({code}) >> (35 - 5 * i)) & 31) + 1 AS INTEGER), 1) "
            f"FOR i IN range(8)], '')")


def tag_selects(keys: str, source: str, names: list[str]) -> list[str]:
    """SELECT statements yielding (keys, tag) for each named tagger over `source` aliased e."""
    s: dict[str, list[str]] = {
        "tag_ad_slot": [
            f"SELECT {keys}, printf('LC%02d', e.adspacetype) AS tag FROM {source} e WHERE e.adspacetype >= 1",
            f"SELECT {keys}, 'LN' || e.adspacetypename AS tag FROM {source} e WHERE {nb('e.adspacetypename')}"],
        "tag_app": [f"SELECT {keys}, 'APP' || {resolved_app()} AS tag FROM {source} e {app_join()}"],
        "tag_channel": [f"SELECT {keys}, 'CN' || CAST(e.adplatformproviderid AS VARCHAR) AS tag FROM {source} e "
                        "WHERE e.adplatformproviderid <> 0"],
        "tag_os": [f"SELECT {keys}, CASE e.client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' "
                   f"WHEN 3 THEN 'D00010003' ELSE 'D00010004' END AS tag FROM {source} e"],
        "tag_network": [f"SELECT {keys}, CASE upper(e.networkmannername) WHEN 'WIFI' THEN 'D00020001' "
                        "WHEN '4G' THEN 'D00020002' WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004' "
                        f"ELSE 'D00020005' END AS tag FROM {source} e WHERE {nb('e.networkmannername')}"],
        "tag_carrier": [f"SELECT {keys}, CASE e.ispname WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002' "
                        f"WHEN '电信' THEN 'D00030003' ELSE 'D00030004' END AS tag FROM {source} e "
                        f"WHERE {nb('e.ispname')}"],
        "tag_keywords": [f"SELECT {keys}, 'K' || w AS tag FROM (SELECT e.*, unnest(string_split(e.keywords, '|')) AS w "
                         f"FROM {source} e WHERE e.keywords IS NOT NULL) e "
                         f"WHERE {UTF16_LEN} BETWEEN 3 AND 8 AND w NOT IN (SELECT word FROM stop_words)"],
        "tag_region": [
            f"SELECT {keys}, 'ZP' || e.provincename AS tag FROM {source} e WHERE {nb('e.provincename')}",
            f"SELECT {keys}, 'ZC' || e.cityname AS tag FROM {source} e WHERE {nb('e.cityname')}"],
        "tag_business_area": [
            f"SELECT {keys}, unnest(c.areas) AS tag FROM (SELECT *, {geohash()} AS cell FROM {source} WHERE {IN_BOX}) e "
            "JOIN area_cache c ON c.geohash = e.cell"],
    }
    return [q for n in names for q in s[n]]


DEVICE_TAGGER_NAMES = ["tag_ad_slot", "tag_app", "tag_channel", "tag_os", "tag_network", "tag_carrier",
                       "tag_keywords", "tag_region"]
PERSON_TAGGER_NAMES = ["tag_ad_slot", "tag_app", "tag_os", "tag_network", "tag_carrier", "tag_keywords",
                       "tag_region", "tag_business_area"]


def tag_union(keys: str, source: str, names: list[str]) -> str:
    return "\nUNION ALL\n".join(tag_selects(keys, source, names))


def serialize(key: str, source: str) -> str:
    return (f"SELECT {key}, string_agg(tag || ':' || CAST(weight AS VARCHAR), ',' ORDER BY tag) AS tags "
            f"FROM {source} GROUP BY {key}")


def _int_field(i: int) -> str:
    return (f"CASE WHEN regexp_matches(f[{i + 1}], '^[+-]?[0-9]+$') "
            f"THEN coalesce(try_cast(f[{i + 1}] AS INTEGER), 0) ELSE 0 END")


def _double_field(i: int) -> str:
    """A JVM-style double: optional sign, decimals, exponent, f/d suffix, NaN, Infinity."""
    f = f"f[{i + 1}]"
    return (f"CASE WHEN regexp_matches({f}, '^[\\x00-\\x20]*[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)"
            f"([eE][+-]?[0-9]+)?[fFdD]?)[\\x00-\\x20]*$') "
            f"THEN coalesce(try_cast(regexp_replace(trim({f}, chr(32) || chr(9) || chr(10) || chr(13)), '[fFdD]$', '') "
            f"AS DOUBLE), 0) ELSE 0 END")


def typed_events_sql(lines: str, *more: str) -> str:
    """Typed events from a relation with a `line` column, restating the log parser; `more` are further columns."""
    cols = list(more)
    for i, (name, kind) in enumerate(EVENT_COLUMNS):
        if kind == "int":
            cols.append(f"{_int_field(i)} AS {name}")
        elif kind == "double":
            cols.append(f"{_double_field(i)} AS {name}")
        else:
            cols.append(f"f[{i + 1}] AS \"{name}\"")
    return (f"SELECT {', '.join(cols)} FROM (SELECT *, string_split(line, ',') AS f FROM {lines} "
            f"WHERE length(line) >= 85) WHERE len(f) >= 85")


def number_faults_sql(lines: str) -> str:
    """Empty and malformed fields of every number column, over a relation with a `line` column."""
    double = (r"^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?"
              r"|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)[\x00-\x20]*$")
    valid = {"int": "regexp_matches(f[{0}], '^[+-]?[0-9]+$') AND try_cast(f[{0}] AS INTEGER) IS NOT NULL",
             "double": "regexp_matches(f[{0}], '" + double + "')"}
    return "WITH split AS (SELECT f FROM (SELECT line, string_split(line, ',') AS f FROM " + lines + ") WHERE length(line) >= 85 AND len(f) >= 85)\n" + "\nUNION ALL ".join(
        f"SELECT '{name}' AS column_name, {i} AS position, count_if(f[{i + 1}] = '')::BIGINT AS empty, "
        f"count_if(f[{i + 1}] <> '' AND NOT ({valid[kind].format(i + 1)}))::BIGINT AS malformed FROM split"
        for i, (name, kind) in enumerate(EVENT_COLUMNS) if kind in valid)
