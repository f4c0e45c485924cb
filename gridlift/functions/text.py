"""String helpers for name normalisation, tag splitting and SQL quoting."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_name(name: Column | str) -> Column:
    """Normalise a name for similarity scoring: drop non-ASCII, replace punctuation with spaces, lowercase and trim."""
    ascii_only = F.regexp_replace(name, r"[^\x00-\x7F]", "")
    return F.trim(F.lower(F.regexp_replace(ascii_only, "[^A-Za-z0-9_]", " ")))


def name_key(name: Column | str) -> Column:
    """Build a join key that ignores case, spacing and punctuation; null if no letters or digits remain."""
    return F.nullif(F.lower(F.regexp_replace(name, "[^A-Za-z0-9]", "")), F.lit(""))


def split_tags(tags: Column | str, separator: str = ",") -> Column:
    """Split a delimited string into distinct non-empty tags, without trimming; null yields an empty array."""
    tag_array = F.split(F.coalesce(tags, F.lit("")), re.escape(separator))
    return F.array_distinct(F.array_remove(tag_array, ""))


def text_array(values: Iterable[str]) -> Column:
    """Build a string array literal, passed as a single JSON string to avoid one JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Quote a value as an SQL string literal, also escaping dollar signs to prevent ``${variable}`` substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
