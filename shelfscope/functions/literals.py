"""Decode nested columns written as Python literal text, using JVM-side expressions.

The catalogue export writes ``categories``, ``salesRank`` and ``related`` the way Python prints
lists and dicts: single-quoted strings, double quotes when a name holds an apostrophe, and
``\\xNN`` / ``\\uNNNN`` escapes for non-ASCII letters. JSON readers reject that text, and a
per-row Python parser would leave whole-stage codegen. Each nested shape here has a fixed depth,
so its grammar is regular: one anchored regular expression validates a whole value, and
``regexp_extract_all`` plus higher-order functions pull the tokens out. Text that is not a
complete literal of the expected shape decodes to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Python string token: quoted text whose escapes are well formed. Escapes with a bad hex count
# are syntax errors in Python, so they do not match here either.
_ESCAPE = r"\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8}|[^xuUN])"
STRING = (
    r"(?:'(?:[^'\\\n\r]++|" + _ESCAPE + r")*+'"
    r"|\"(?:[^\"\\\n\r]++|" + _ESCAPE + r")*+\")"
)
INTEGER = r"[+-]?[0-9]++"


def _seq(item: str, open_: str, close: str) -> str:
    """A bracketed, comma-separated sequence of ``item`` with an optional trailing comma."""
    return (
        open_ + r"\s*(?:" + item + r"(?:\s*,\s*" + item + r")*+\s*,?\s*)?" + close
    )


STRING_LIST = _seq(STRING, r"\[", r"\]")
RANK_ENTRY = STRING + r"\s*:\s*" + INTEGER
RELATION_ENTRY = STRING + r"\s*:\s*" + STRING_LIST

CATEGORIES_SHAPE = r"^\s*" + _seq(STRING_LIST, r"\[", r"\]") + r"\s*\z"
SALES_RANK_SHAPE = r"^\s*" + _seq(RANK_ENTRY, r"\{", r"\}") + r"\s*\z"
RELATED_SHAPE = r"^\s*" + _seq(RELATION_ENTRY, r"\{", r"\}") + r"\s*\z"

# Entry extractors: group 1 is the key token, group 2 the value text.
_RANK_CAPTURE = r"(" + STRING + r")\s*:\s*(" + INTEGER + r")"
_RELATION_CAPTURE = r"(" + STRING + r")\s*:\s*(" + STRING_LIST + r")"

# Pieces of a string body: runs of escapes that decode together, single escapes, plain text.
_PIECES = (
    r"(?:\\x[0-9a-fA-F]{2})++|(?:\\u[0-9a-fA-F]{4})++|\\U[0-9a-fA-F]{8}"
    r"|\\[0-7]{1,3}|\\[\s\S]|[^\\]++"
)

# Python's one-letter escapes and the characters they stand for.
_SIMPLE_ESCAPES = {
    "\\\\": "\\",
    "\\'": "'",
    '\\"': '"',
    "\\a": "\x07",
    "\\b": "\x08",
    "\\f": "\x0c",
    "\\n": "\n",
    "\\r": "\r",
    "\\t": "\t",
    "\\v": "\x0b",
    "\\\n": "",
}


def _decode_piece(p: Column) -> Column:
    head = F.substring(p, 1, 2)
    hex_digits = F.regexp_replace(p, r"\\[xuU]", "")
    simple = F.when(F.lit(False), F.lit(None).cast("string"))
    for escape, char in _SIMPLE_ESCAPES.items():
        simple = simple.when(p == F.lit(escape), F.lit(char))
    return (
        F.when(~p.startswith("\\"), p)
        .when(head == F.lit("\\x"), F.decode(F.unhex(hex_digits), "ISO-8859-1"))
        .when(head == F.lit("\\u"), F.decode(F.unhex(hex_digits), "UTF-16BE"))
        .when(head == F.lit("\\U"), F.decode(F.unhex(hex_digits), "UTF-32"))
        .when(
            p.rlike(r"^\\[0-7]{1,3}$"),
            F.decode(
                F.unhex(F.lpad(F.conv(F.substring(p, 2, 3), 8, 16), 4, "0")), "UTF-16BE"
            ),
        )
        .otherwise(F.coalesce(simple, p))
    )


def unquote(token: Column) -> Column:
    """The text of one quoted Python string token, escapes decoded."""
    body = F.substring(token, F.lit(2), F.length(token) - F.lit(2))
    pieces = F.regexp_extract_all(body, F.lit(_PIECES), F.lit(0))
    decoded = F.array_join(F.transform(pieces, _decode_piece), "")
    return F.when(F.instr(body, "\\") == 0, body).otherwise(decoded)


def _strings_in(list_text: Column) -> Column:
    return F.transform(F.regexp_extract_all(list_text, F.lit(STRING), F.lit(0)), unquote)


def decode_categories(text: Column) -> Column:
    """``[['A', 'B'], ['C']]`` text to ``array<array<string>>``; NULL unless well formed."""
    inner_text = F.regexp_replace(text, r"^\s*\[", "")
    inner = F.regexp_extract_all(inner_text, F.lit(STRING_LIST), F.lit(0))
    return F.when(text.rlike(CATEGORIES_SHAPE), F.transform(inner, _strings_in))


def _python_dict(keys: Column, values: Column, value_type: str) -> Column:
    """Build a map the way a Python dict literal does: a repeated key keeps its first position
    and takes its last value.

    One ``aggregate`` walks the (key, value) pairs, so ``keys`` and ``values`` are each
    evaluated once per row; the accumulator only ever holds distinct keys.
    """
    entry_type = f"array<struct<k:string,v:{value_type}>>"
    start = F.array().cast(entry_type)

    def step(acc: Column, e: Column) -> Column:
        replaced = F.transform(
            acc,
            lambda x: F.when(x["k"] == e["k"], F.struct(x["k"].alias("k"), e["v"].alias("v")))
            .otherwise(x),
        )
        appended = F.concat(acc, F.array(F.struct(e["k"].alias("k"), e["v"].alias("v"))))
        return F.when(F.exists(acc, lambda x: x["k"] == e["k"]), replaced).otherwise(appended)

    pairs = F.arrays_zip(keys.alias("k"), values.alias("v"))
    return F.map_from_entries(F.aggregate(pairs, start, step))


def decode_sales_rank(text: Column) -> Column:
    """``{'Toys': 12}`` text to ``map<string,bigint>`` in text order; NULL unless well formed.
    A rank that does not fit a 64-bit integer makes the whole value undecodable."""
    keys = F.transform(F.regexp_extract_all(text, F.lit(_RANK_CAPTURE), F.lit(1)), unquote)
    ranks = F.transform(
        F.regexp_extract_all(text, F.lit(_RANK_CAPTURE), F.lit(2)), lambda r: r.try_cast("bigint")
    )
    fits = F.forall(ranks, lambda r: r.isNotNull())
    return F.when(text.rlike(SALES_RANK_SHAPE) & fits, _python_dict(keys, ranks, "bigint"))


def decode_related(text: Column) -> Column:
    """``{'also_viewed': ['B01', ...]}`` text to ``map<string,array<string>>`` in text order;
    NULL unless well formed."""
    keys = F.transform(F.regexp_extract_all(text, F.lit(_RELATION_CAPTURE), F.lit(1)), unquote)
    lists = F.transform(
        F.regexp_extract_all(text, F.lit(_RELATION_CAPTURE), F.lit(2)), _strings_in
    )
    return F.when(text.rlike(RELATED_SHAPE), _python_dict(keys, lists, "array<string>"))


def top_category(categories: Column) -> Column:
    """First name of the first category path; NULL when absent, empty or ''."""
    return F.nullif(F.get(F.get(categories, 0), 0), F.lit(""))


def first_entry(mapping: Column) -> Column:
    """The first entry of a map in its stored order, as a ``struct<key, value>``; NULL if empty."""
    return F.get(F.map_entries(mapping), 0)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The same decoding stated in DuckDB SQL, as an independent reference for the tests. RE2 has
# no possessive quantifiers, and its \s lacks \v, so white space is spelled out.

_SQL_WS = r"[\t\n\x0B\f\r ]"
_SQL_ESC = r"\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8}|[^xuUN])"
SQL_STRING = (
    r"(?:'(?:[^'\\\n\r]|" + _SQL_ESC + r")*'" + r'|"(?:[^"\\\n\r]|' + _SQL_ESC + r')*")'
)


def _sql_seq(item: str, open_: str, close: str) -> str:
    w = _SQL_WS
    return f"{open_}{w}*(?:{item}(?:{w}*,{w}*{item})*{w}*,?{w}*)?{close}"


SQL_STRING_LIST = _sql_seq(SQL_STRING, r"\[", r"\]")
SQL_CATEGORIES_SHAPE = f"{_SQL_WS}*{_sql_seq(SQL_STRING_LIST, chr(92) + '[', chr(92) + ']')}{_SQL_WS}*"
SQL_RANK_ENTRY = f"({SQL_STRING}){_SQL_WS}*:{_SQL_WS}*([+-]?[0-9]+)"
SQL_SALES_RANK_SHAPE = (
    f"{_SQL_WS}*{_sql_seq(f'{SQL_STRING}{_SQL_WS}*:{_SQL_WS}*[+-]?[0-9]+', chr(92) + '{', chr(92) + '}')}"
    f"{_SQL_WS}*"
)
SQL_RELATION_ENTRY = f"({SQL_STRING}){_SQL_WS}*:{_SQL_WS}*({SQL_STRING_LIST})"
SQL_RELATED_SHAPE = (
    f"{_SQL_WS}*{_sql_seq(f'{SQL_STRING}{_SQL_WS}*:{_SQL_WS}*{SQL_STRING_LIST}', chr(92) + '{', chr(92) + '}')}"
    f"{_SQL_WS}*"
)
_SQL_PIECES = r"\\x[0-9a-fA-F]{2}|\\u[0-9a-fA-F]{4}|\\U[0-9a-fA-F]{8}|\\[0-7]{1,3}|\\[\s\S]|[^\\]+"


def sql_text(value: str) -> str:
    """A DuckDB string literal."""
    return "'" + value.replace("'", "''") + "'"


def sql_unquote(token: str) -> str:
    """DuckDB expression for the text of one quoted Python string token ``token``."""
    body = f"substr({token}, 2, length({token}) - 2)"
    piece = (
        "CASE WHEN NOT starts_with(p, '\\') THEN p "
        "WHEN p[2] IN ('x', 'u', 'U') THEN chr(CAST(('0x' || substr(p, 3)) AS INTEGER)) "
        "WHEN regexp_full_match(p, '\\\\[0-7]{1,3}') THEN "
        "chr(CAST(list_reduce(list_transform(split(substr(p, 2), ''), lambda d: CAST(d AS INTEGER)), "
        "lambda a, d: a * 8 + d) AS INTEGER)) "
        "WHEN p = '\\\\' THEN '\\' WHEN p = '\\''' THEN '''' WHEN p = '\\\"' THEN '\"' "
        "WHEN p = '\\a' THEN chr(7) WHEN p = '\\b' THEN chr(8) WHEN p = '\\f' THEN chr(12) "
        "WHEN p = '\\n' THEN chr(10) WHEN p = '\\r' THEN chr(13) WHEN p = '\\t' THEN chr(9) "
        "WHEN p = '\\v' THEN chr(11) WHEN p = '\\' || chr(10) THEN '' ELSE p END"
    )
    return (
        f"array_to_string(list_transform(regexp_extract_all({body}, {sql_text(_SQL_PIECES)}), "
        f"lambda p: {piece}), '')"
    )


def sql_strings_in(list_text: str) -> str:
    """DuckDB expression: the decoded strings of a list literal's text."""
    return (
        f"list_transform(regexp_extract_all({list_text}, {sql_text(SQL_STRING)}), "
        f"lambda t: {sql_unquote('t')})"
    )


# Per products row: the decoded top category, first sales-rank entry, and decode outcomes.
DECODED_PRODUCTS_SQL = f"""
SELECT *,
  CASE WHEN cat_ok AND cat_first IS NOT NULL AND cat_first <> '' THEN cat_first END AS category,
  CASE WHEN rank_ok AND len(rank_keys) > 0 THEN rank_keys[1] END AS bestSalesCategory,
  CASE WHEN rank_ok AND len(rank_keys) > 0 THEN
    CAST(rank_vals[len(rank_keys) - list_position(list_reverse(rank_keys), rank_keys[1]) + 1] AS BIGINT)
  END AS bestSalesRank
FROM (
  SELECT *,
    regexp_full_match(categories, {sql_text(SQL_CATEGORIES_SHAPE)}) AS cat_ok,
    regexp_full_match(categories, {sql_text(SQL_CATEGORIES_SHAPE)})
      AND regexp_full_match(categories, {sql_text(_SQL_WS + '*' + chr(92) + '[' + _SQL_WS + '*' + chr(92) + ']' + _SQL_WS + '*')}) AS cat_empty,
    CASE WHEN regexp_matches(categories, {sql_text('^' + _SQL_WS + '*' + chr(92) + '[' + _SQL_WS + '*' + chr(92) + '[' + _SQL_WS + '*' + SQL_STRING)})
      THEN {sql_unquote("regexp_extract(categories, " + sql_text('^' + _SQL_WS + '*' + chr(92) + '[' + _SQL_WS + '*' + chr(92) + '[' + _SQL_WS + '*(' + SQL_STRING + ')') + ", 1)")}
    END AS cat_first,
    regexp_full_match(salesRank, {sql_text(SQL_SALES_RANK_SHAPE)})
      AND list_bool_and(list_transform(regexp_extract_all(salesRank, {sql_text(SQL_RANK_ENTRY)}, 2),
                                       lambda r: TRY_CAST(r AS BIGINT) IS NOT NULL)) IS NOT FALSE AS rank_ok,
    list_transform(regexp_extract_all(salesRank, {sql_text(SQL_RANK_ENTRY)}, 1), lambda t: {sql_unquote('t')}) AS rank_keys,
    regexp_extract_all(salesRank, {sql_text(SQL_RANK_ENTRY)}, 2) AS rank_vals,
    regexp_full_match(related, {sql_text(SQL_RELATED_SHAPE)}) AS rel_ok
  FROM products
)
"""

# One row per (products row, relation key): the key and its list's text, dictionaries built as
# Python builds them (a repeated key keeps its first position and takes its last list).
RELATED_ENTRIES_SQL = f"""
SELECT src, ks[i] AS relation, ls[len(ks) - list_position(list_reverse(ks), ks[i]) + 1] AS list_text
FROM (
  SELECT *, unnest(generate_series(1, len(ks))) AS i
  FROM (
    SELECT asin AS src,
      list_transform(regexp_extract_all(related, {sql_text(SQL_RELATION_ENTRY)}, 1),
                     lambda t: {sql_unquote('t')}) AS ks,
      regexp_extract_all(related, {sql_text(SQL_RELATION_ENTRY)}, 2) AS ls
    FROM products WHERE regexp_full_match(related, {sql_text(SQL_RELATED_SHAPE)})))
WHERE list_position(ks, ks[i]) = i
"""

# Per (products row, relation key): the list's length.
RELATED_LISTS_SQL = f"""
SELECT src, relation, len(regexp_extract_all(list_text, {sql_text(SQL_STRING)})) AS n
FROM ({RELATED_ENTRIES_SQL})
"""

# One row per listing: (src, relation, position, dst).
RELATED_EDGES_SQL = f"""
WITH ids AS (SELECT src, relation, {sql_strings_in('list_text')} AS l FROM ({RELATED_ENTRIES_SQL}))
SELECT src, relation, CAST(j - 1 AS INTEGER) AS position, l[j] AS dst
FROM (SELECT *, unnest(generate_series(1, len(l))) AS j FROM ids)
"""


def sql_relation_length(related: str, relation: str) -> str:
    """DuckDB expression: the length of the list under ``relation`` in the related text
    ``related``; NULL when the text does not decode or lacks the key."""
    keys = (
        f"list_transform(regexp_extract_all({related}, {sql_text(SQL_RELATION_ENTRY)}, 1), "
        f"lambda t: {sql_unquote('t')})"
    )
    lists = f"regexp_extract_all({related}, {sql_text(SQL_RELATION_ENTRY)}, 2)"
    last = f"len({keys}) - list_position(list_reverse({keys}), {sql_text(relation)}) + 1"
    return (
        f"CASE WHEN regexp_full_match({related}, {sql_text(SQL_RELATED_SHAPE)}) "
        f"AND list_contains({keys}, {sql_text(relation)}) "
        f"THEN len(regexp_extract_all(({lists})[{last}], {sql_text(SQL_STRING)})) END"
    )
