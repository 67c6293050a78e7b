"""Case conversion and encoding for column and directory names."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame


def camel_case(name: str) -> str:
    """Convert snake_case to camelCase, e.g. ``login_name`` to ``loginName``."""
    first, *rest = name.lower().split("_")
    return first + "".join(word.capitalize() for word in rest)


def snake_case(name: str) -> str:
    """Convert camelCase to snake_case, e.g. ``loginName`` to ``login_name``."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()


def rename_columns(df: DataFrame, rename_fn: Callable[[str], str]) -> DataFrame:
    """Apply ``rename_fn`` to every column name."""
    return df.toDF(*map(rename_fn, df.columns))


def encode_storage_name(name: str) -> str:
    """Reversibly encode any string as a safe directory or column name.

    Ordinary snake_case names are unchanged. Encoded names are safe from path traversal, never start with an
    underscore, and do not collide even when compared case-insensitively.
    """
    return re.sub(r"\A_|[^a-z0-9_]", lambda match: f"~{ord(match[0]):x}~", name) or "~~"


def decode_storage_name(encoded: str) -> str:
    """Decode a name produced by :func:`encode_storage_name`."""
    return re.sub(
        r"~([0-9a-f]*)~",
        lambda match: chr(int(match[1], 16)) if match[1] else "",
        encoded,
    )
