"""Masking and pseudonymisation column functions.

All of them are built-in string expressions (no Python UDF), so they run
inside whole-stage codegen. Lengths and positions count Unicode code points;
nothing is trimmed; NULL in gives NULL out.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_iban(c: Column | str) -> Column:
    """First 4 characters, max(length - 8, 0) asterisks, last 4 characters.

    Values of 8 characters or fewer stay readable (``ABCDEF`` gives ``ABCDCDEF``).
    """
    c = _col(c)
    n = F.char_length(c)
    return F.concat(
        F.substring(c, 1, 4),
        F.repeat(F.lit("*"), F.greatest(n - F.lit(8), F.lit(0))),
        F.substring(c, -4, 4),
    )


def mask_email(c: Column | str) -> Column:
    """First character, ``***``, then everything from the last ``@``.

    Unchanged when no ``@`` follows the first character.
    """
    return F.regexp_replace(_col(c), r"(?s)^(.).*(@[^@]*)$", "$1***$2")


def mask_name(c: Column | str) -> Column:
    """First character then ``***``; empty text gives ``***``."""
    c = _col(c)
    return F.concat(F.substring(c, 1, 1), F.lit("***"))


def pseudonymize(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text, unsalted and untrimmed."""
    return F.sha2(_col(c), 256)


#: The mask bound to each PII tag.
TAG_MASKS = {
    "class.iban": mask_iban,
    "class.email_address": mask_email,
    "class.name": mask_name,
}

#: SQL bodies of the mask functions, registered by ``register_sql_masks``.
SQL_MASK_FUNCTIONS = {
    "mask_iban": (
        "concat(substring(value, 1, 4), repeat('*', greatest(char_length(value) - 8, 0)), "
        "substring(value, -4, 4))"
    ),
    "mask_email": r"regexp_replace(value, '(?s)^(.).*(@[^@]*)$', '$1***$2')",
    "mask_name": "concat(substring(value, 1, 1), '***')",
}


def register_sql_masks(spark: SparkSession) -> list[str]:
    """Register ``mask_iban``, ``mask_email`` and ``mask_name`` as SQL functions.

    They are SQL-bodied temporary functions, so the optimizer inlines them into
    the calling query like any built-in expression.
    """
    for name, body in SQL_MASK_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(value STRING) RETURNS STRING RETURN {body}")
    return list(SQL_MASK_FUNCTIONS)
