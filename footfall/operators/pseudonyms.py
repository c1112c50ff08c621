"""Pseudonyms for the people and devices in raw AP lines.

Lines stay as they are but for accounts, device addresses and IP addresses, so the same jobs can build visits from them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What is replaced; the text around a match stays, and so does a named field. A placeholder login names nobody.
DEVICE_PATTERN = r"(?<=mac=')[\w:]+(?=')"
ACCOUNT_PATTERN = r"(?<=identity=')(?!anonymous['@])[^'@]+(?=[^']*')"
ADDRESS_PATTERN = r"(?<field>(?:client_ip|src|dst)='?)[\d.]+"


def replace_each(text: Column, pattern: str, replacement: Callable[[Column], Column]) -> Column:
    """``text`` with every match of the pattern replaced by a function of the match."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.array_join(F.zip_with(F.split(text, pattern, -1), found, lambda rest, original: F.concat(
        rest, F.coalesce(replacement(original), F.lit("")))), "")


def pseudonym(key: Column, kind: str, original: Column) -> Column:
    """128 bits of a keyed hash, as hexadecimal digits: equal for equal originals of a kind, and not to be undone or
    guessed without the key."""
    inner = F.sha2(F.concat(key, F.lit(f"{kind}:"), original), 256)
    return F.substring(F.sha2(F.concat(key, inner), 256), 1, 32)


def pseudonymise(lines: DataFrame, key: DataFrame) -> DataFrame:
    """The same rows with pseudonyms in ``line``.

    ``key`` is one row of one text. It is a table so that plans and event logs, which show literals, don't give it away.
    """
    keyed = lines.withColumn("_key", F.sha2(key.select(F.col(key.columns[0]).cast("binary")).scalar(), 256))
    # One column after the other, so that Spark works out each step once and not for every use in the next.
    for kind, pattern in (("device", DEVICE_PATTERN), ("account", ACCOUNT_PATTERN)):
        keyed = keyed.withColumn("line", replace_each(
            F.col("line"), pattern, lambda original, kind=kind: pseudonym(F.col("_key"), kind, original)))
    return keyed.withColumn("line", F.regexp_replace("line", ADDRESS_PATTERN, "${field}0.0.0.0")).drop("_key")
