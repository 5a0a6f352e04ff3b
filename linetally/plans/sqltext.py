"""Building blocks of the DuckDB statements kept beside each query.

The statements restate, in plain SQL over the same tables, what a
query returns; tests run them in DuckDB and compare. The pieces below are the
shared definitions (white space, trimming, numbers, valid lines) written once.
"""

# The white-space characters as an RE2 class: U+0009-000D, U+001C-0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WS = (
    "[\\x{09}-\\x{0D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def trimmed(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


NUMBER_RE = (
    "^[+-]?(([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$"
)


def number(expr: str) -> str:
    """DuckDB double of already trimmed text, or NULL."""
    return (
        f"CASE WHEN NOT regexp_full_match({expr}, '{NUMBER_RE}') THEN NULL "
        f"WHEN regexp_full_match({expr}, '^[+-]?(?i:nan)$') THEN CAST('nan' AS DOUBLE) "
        f"ELSE CAST(regexp_replace({expr}, '^[+]', '') AS DOUBLE) END"
    )


def finite(expr: str) -> str:
    return f"(NOT isnan({expr}) AND NOT isinf({expr}))"


TOKENS = f"""
tok AS (
  SELECT line_id, source_file, unnest(string_split_regex(s, '{WS}+')) AS token
  FROM (SELECT line_id, source_file, {trimmed('line')} AS s FROM corpus_lines)
  WHERE s <> ''
)"""

VALID_CUSTOMERS = f"""
cparts AS (
  SELECT line_id, landed_at, string_split({trimmed('line')}, ',') AS f FROM customer_lines
),
cust AS (
  SELECT line_id, landed_at, {trimmed('f[1]')} AS id, {trimmed('f[2]')} AS start_date,
         {trimmed('f[3]')} AS name
  FROM cparts
  WHERE len(f) = 3 AND len(string_split({trimmed('f[2]')}, '/')) = 3
)"""

VALID_ORDERS = f"""
oparts AS (
  SELECT line_id, landed_at, string_split({trimmed('line')}, ',') AS f FROM order_lines
),
ord AS (
  SELECT line_id, landed_at, {trimmed('f[1]')} AS id, {number(trimmed('f[2]'))} AS total
  FROM oparts
  WHERE len(f) = 2 AND {number(trimmed('f[2]'))} IS NOT NULL
)"""

NUMBERS = f"""
nums AS (
  SELECT line_id, source_file, {number(trimmed('line'))} AS value FROM number_lines
),
vals AS (
  SELECT line_id, source_file, value FROM nums WHERE value IS NOT NULL AND {finite('value')}
)"""


def _typed_fields(table: str) -> str:
    """Fields of each non-empty line, split at commas outside double quotes.

    Splitting at the quotes first puts the quoted parts at even positions;
    their commas are protected, the parts are joined without the quotes and
    the result is split at the remaining commas. This restates the typed
    scan for lines whose quotes enclose whole fields.
    """
    protect = (
        "list_transform(string_split(line, '\"'), "
        "lambda p, i: CASE WHEN i % 2 = 0 THEN replace(p, ',', chr(1)) ELSE p END)"
    )
    return (
        f"SELECT line_id, list_transform(string_split(array_to_string({protect}, ''), ','), "
        f"lambda x: nullif(replace(x, chr(1), ','), '')) AS f FROM {table} WHERE line <> ''"
    )


TYPED_CUSTOMERS = f"""
tcf AS ({_typed_fields('customer_lines')}),
tcust AS (SELECT line_id, f[1] AS id, f[2] AS start_date, f[3] AS name FROM tcf)"""

TYPED_ORDERS = f"""
tof AS ({_typed_fields('order_lines')}),
tord AS (SELECT line_id, f[1] AS id, {number(trimmed('f[2]'))} AS total FROM tof)"""
