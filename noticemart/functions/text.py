"""Column expressions for cleaning and comparing names, domains and URLs."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from noticemart.functions import ColumnOrName, to_column

UNKNOWN = "unknown"

# Suffixes that distinguish the channels of a site listed more than once.
CHANNEL_SUFFIXES = ("_ugc", "_hybrid", "_Hybrid", "_cyberlocker", "_UGC", "_Cy", "_cy")


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize a name for comparison by lowercasing it and trimming trailing spaces."""
    return F.rtrim(F.lower(name))


def normalize_name_or_unknown(*names: ColumnOrName) -> Column:
    """Normalize the first non-null name, defaulting to "unknown" if all are null."""
    return normalize_name(F.coalesce(*names, F.lit(UNKNOWN)))


def lower_or_unknown(code: ColumnOrName) -> Column:
    return F.coalesce(F.lower(code), F.lit(UNKNOWN))


def first_non_empty(*texts: ColumnOrName) -> Column:
    """Return the first non-null, non-empty string. The last argument is the fallback and is returned as is."""
    *candidates, fallback = texts
    return F.coalesce(
        *(F.nullif(to_column(text), F.lit("")) for text in candidates), fallback
    )


def first_matching_label(
    text: ColumnOrName, rules: Sequence[tuple[str, str]]
) -> Column:
    """Return the label of the first (substring, label) rule whose substring occurs in `text`; null if none match."""
    labels = (
        F.when(to_column(text).contains(substring), label) for substring, label in rules
    )
    return F.coalesce(*labels, F.lit(None).cast("string"))


def map_lookup(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up `key` in a small literal map; null if the key is missing."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair)),
        to_column(key),
    )


def title_case(text: ColumnOrName) -> Column:
    """Uppercase each letter that does not follow another letter, and lowercase the rest.

    Unlike `initcap`, a word also starts after a hyphen, an apostrophe or a digit.
    """
    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    cased_tokens = F.transform(
        tokens,
        lambda token: F.when(token.rlike(r"\A\p{L}"), _capitalize(token)).otherwise(
            token
        ),
    )
    return F.array_join(cased_tokens, "")


def display_case(name: ColumnOrName, overrides: Mapping[str, str]) -> Column:
    """Capitalize only the first character, unless `overrides` has an entry for the normalized name."""
    return F.coalesce(
        map_lookup(normalize_name(name), overrides), _capitalize(to_column(name))
    )


def url_host(url: ColumnOrName) -> Column:
    """Return the lowercased URL up to its third slash, without http(s)://. Ports and other schemes are preserved."""
    return F.regexp_replace(F.lower(F.substring_index(url, "/", 3)), r"\Ahttps?://", "")


def clean_domain(
    domain: ColumnOrName, suffixes: Sequence[str] = CHANNEL_SUFFIXES
) -> Column:
    """Strip channel suffixes from a domain, preferring the longest match when suffixes overlap."""
    return F.regexp_replace(
        domain, "|".join(map(re.escape, sorted(suffixes, key=len, reverse=True))), ""
    )


def short_domain(domain: ColumnOrName) -> Column:
    """Return the second and third labels of a domain, or the full domain if it has fewer than three."""
    labels = F.split(domain, r"\.")
    return F.when(
        F.size(labels) >= 3, F.array_join(F.slice(labels, 2, 2), ".")
    ).otherwise(to_column(domain))


def text_between(text: ColumnOrName, start_delim: str, end_delim: str) -> Column:
    """Extract text between the first `start_delim` and the next `end_delim`, across lines; null if either is absent."""
    remainder = F.get(F.split(text, re.escape(start_delim), 2), 1)
    return F.when(
        remainder.contains(end_delim), F.substring_index(remainder, end_delim, 1)
    )


def single_line(text: ColumnOrName) -> Column:
    """Replace each carriage return, line feed and tab with a space so the text fits in one TSV field."""
    # `replace` scans bytes, whereas `translate` would decode every character.
    for separator in "\r\n\t":
        text = F.replace(text, F.lit(separator), F.lit(" "))
    return text


def _capitalize(text: Column) -> Column:
    return F.concat(F.upper(F.left(text, F.lit(1))), F.lower(F.substr(text, F.lit(2))))
