"""SQL expressions for parsing numbers, dates and lot keys from raw text."""

from lotlens.functions.expressions import is_in, quoted

WHITE_SPACE = " \t\r\n"

# Missing-value markers found in spreadsheet and DataFrame exports.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Validate against these patterns before casting, since Spark also accepts strings like '1d', '0x1p3' and '2020-1'.
_NUMBER_PATTERN = r"\A[ \t\r\n]*+[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+[ \t\r\n]*+\z"
_ISO_DATE_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)
_US_DATE_PATTERN = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"

# Excel serial dates for 0001-01-01 and 10000-01-01, relative to the 1899-12-30 epoch.
_MIN_SERIAL_DATE = -693_593
_END_SERIAL_DATE = 2_958_466
_SECONDS_PER_DAY = 86_400


def trimmed(text: str) -> str:
    """Trim leading and trailing spaces, tabs and line breaks from ``text``."""
    return f"btrim({text}, {quoted(WHITE_SPACE)})"


def is_missing(text: str) -> str:
    """Check whether ``text`` is null or a missing-value marker, without trimming it."""
    return f"coalesce({is_in(text, MISSING_MARKERS)}, true)"


def as_text(text: str) -> str:
    """Replace missing-value markers with null, leaving other strings unchanged."""
    return f"IF({is_missing(text)}, NULL, {text})"


def as_number(text: str) -> str:
    """Parse ``text`` as a double in decimal or scientific notation; null if invalid or infinite."""
    parsed = (
        f"try_cast(IF({text} RLIKE {quoted(_NUMBER_PATTERN)}, {text}, NULL) AS double)"
    )
    return f"nullif(nullif({parsed}, double('inf')), double('-inf'))"


def as_whole_number(text: str) -> str:
    """Parse ``text`` as a bigint, truncating toward zero; null if invalid or outside the 64-bit range."""
    # Exclude exactly 2^63, which the cast would otherwise clamp to the maximum bigint.
    return f"try_cast(nullif({as_number(text)}, pow(2, 63)) AS bigint)"


def as_timestamp(text: str) -> str:
    """Parse ``text`` as yyyy-MM-dd HH:mm:ss, yyyy-MM-dd or MM/dd/yyyy; null for other formats or invalid dates."""
    iso = f"regexp_replace({trimmed(text)}, {quoted(_US_DATE_PATTERN)}, '$3-$1-$2')"
    return f"try_cast(regexp_extract({iso}, {quoted(_ISO_DATE_PATTERN)}, 0) AS timestamp_ntz)"


def serial_date_as_timestamp(days: str) -> str:
    """Convert an Excel serial date to a timestamp rounded to the second; null outside the years 1 to 9999."""
    seconds = f"rint({days} * {_SECONDS_PER_DAY})"
    in_range = f"{seconds} >= {_MIN_SERIAL_DATE * _SECONDS_PER_DAY} AND {seconds} < {_END_SERIAL_DATE * _SECONDS_PER_DAY}"
    timestamp = f"TIMESTAMP_NTZ '1899-12-30 00:00:00' + INTERVAL 1 SECOND * {seconds}"
    return f"IF({in_range}, {timestamp}, NULL)"


_PARSERS_BY_TYPE = {
    "string": as_text,
    "double": as_number,
    "bigint": as_whole_number,
    "timestamp_ntz": as_timestamp,
}


def as_type(text: str, data_type: str) -> str:
    """Parse ``text`` with the parser for ``data_type``."""
    return _PARSERS_BY_TYPE[data_type](text)


def normalize_column_name(text: str) -> str:
    """Trim and uppercase a header and collapse its whitespace so that formatting variants compare equal."""
    return f"coalesce(upper(regexp_replace({trimmed(text)}, {quoted(f'[{WHITE_SPACE}]+')}, ' ')), '')"


def lot_key(borough: str, block: str, lot: str) -> str:
    """Build the BBL key: borough, block zero-padded to five digits and lot to four. Longer parts are not truncated."""
    return f"format_string('%d%05d%04d', {borough}, {block}, {lot})"


def extract_file_name(uri: str) -> str:
    """Extract the decoded file name from a percent-encoded URI."""
    return f"url_decode(replace(substring_index({uri}, '/', -1), '+', '%2B'))"
