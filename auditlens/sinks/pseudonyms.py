"""A copy of the log for outside analysts, in which pseudonyms stand for people and addresses.

A pseudonym is a keyed hash (HMAC) of the exact text it replaces, so equal texts stay equal
across columns, rows and runs with the same secret, and nobody without the secret can test a guess.
The secret travels to the tasks inside the functions that need it and never becomes part of a
query plan, which Spark would log.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from auditlens.functions.predicates import SYSTEM_ACTORS
from auditlens.session import ship_package
from auditlens.sinks.files import land_by_date

# A user's folder in a workspace path: what comes before it, its name, and the rest.
_USER_FOLDER = r"(?s)^(.*?/Users/)([^/]+)(.*)$"
# The longest local part and domain that a mail address can have.
_LOCAL, _DOMAIN = 64, 255


def pseudonym_of(secret: str) -> Callable[[str | None], str | None]:
    """A function from a text to its pseudonym; NULL, empty text and the platform's own actors stay."""
    key = secret.encode()

    def pseudonym(text: str | None) -> str | None:
        if not text or text in SYSTEM_ACTORS:
            return text
        return "anon-" + hmac.new(key, text.encode(), hashlib.sha256).hexdigest()[:40]

    return pseudonym


def possible_addresses(text: str) -> set[str]:
    """Every part of a text that may be a mail address: around an @, from one word's start to another's end."""
    found = set()
    at = text.find("@")
    while at >= 0:
        starts, ends = [], []
        for i in range(at - 1, max(at - _LOCAL, 0) - 1, -1):
            if text[i].isspace() or text[i] == "@":
                break
            if i == 0 or not text[i - 1].isalnum():
                starts.append(i)
        for i in range(at + 1, min(at + _DOMAIN, len(text) - 1) + 1):
            if not (text[i].isalnum() or text[i] in ".-"):
                break
            if text[i].isalnum() and not text[i + 1 : i + 2].isalnum():
                ends.append(i + 1)
        found.update(text[a:b] for a in starts for b in ends)
        at = text.find("@", at + 1)
    return found


def replace_addresses(text: str, known: Iterable[str], pseudonym: Callable[[str], str]) -> str:
    """Put pseudonyms for the known addresses in a text; of overlapping ones the longest counts."""
    inside = sorted(possible_addresses(text).intersection(known), key=len, reverse=True)
    if not inside:
        return text
    whole_words = rf"(?<![^\W_])(?:{'|'.join(map(re.escape, inside))})(?![^\W_])"
    return re.sub(whole_words, lambda m: pseudonym(m.group()), text)


def _swapped(value: Column, old: str, new: str) -> Column:
    """What the array ``new`` holds where ``old`` holds the value; the value itself if it is not there."""
    return F.coalesce(F.get(F.col(new), (F.array_position(F.col(old), value) - 1).cast("int")), value)


def pseudonymised(df: DataFrame, secret: str) -> DataFrame:
    """The log with pseudonyms for actors, source addresses and the owners of user folders.

    An actor's mail address is also replaced where it stands inside another text. All else stays,
    copies of events and repeated parameters included.
    """
    ship_package(df.sparkSession)
    pseudonym = pseudonym_of(secret)

    @F.pandas_udf("array<string>")
    def pseudonyms(names: pd.Series) -> pd.Series:
        return names.map(lambda row: [pseudonym(n) for n in row])

    @F.pandas_udf("array<string>")
    def addresses_in(texts: pd.Series) -> pd.Series:
        return texts.map(lambda row: sorted(set().union(*map(possible_addresses, row))))

    @F.pandas_udf("array<string>")
    def rewritten(texts: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([[replace_addresses(t, k, pseudonym) for t in row] for row, k in zip(texts, known)], dtype=object)

    names = {"user_identity": ["email", "subject_name"], "identity_metadata": ["run_by", "run_as"]}
    plain = [f.name for f in df.schema if isinstance(f.dataType, StringType) and f.name != "source_ip_address"]
    replies = [f.name for f in df.schema["response"].dataType if isinstance(f.dataType, StringType)]

    piece = lambda value, i: F.regexp_extract(value, _USER_FOLDER, i)
    in_folder = lambda name, value: (name == "path") & F.coalesce(value.rlike(_USER_FOLDER), F.lit(False))
    entries = F.coalesce(F.map_entries("request_params"), F.array())
    owners = F.transform(F.filter(entries, lambda e: in_folder(e.key, e.value)), lambda e: piece(e.value, 2))
    params = F.transform(
        entries,
        lambda e: F.when(in_folder(e.key, e.value), F.array(piece(e.value, 1), piece(e.value, 3))).otherwise(F.array(e.value)),
    )
    people = F.array("source_ip_address", *(f"{c}.{n}" for c, fields in names.items() for n in fields))
    texts = F.concat(F.array(*plain, *(f"response.{r}" for r in replies)), F.flatten(params))
    rows = df.withColumns(
        {
            "_names": F.array_distinct(F.concat(people, owners)),
            "_texts": F.array_distinct(F.filter(texts, lambda t: t.contains("@"))),
        }
    )

    # Which of the log's own addresses each combination of texts holds, looked up once for all its rows.
    known = df.select(F.trim("user_identity.email").alias("address")).where(F.col("address").contains("@")).distinct()
    asked = rows.where(F.size("_texts") > 0).select("_texts").distinct()
    held = (
        asked.select("_texts", F.explode(addresses_in("_texts")).alias("address"))
        .join(known, "address")
        .groupBy("_texts")
        .agg(F.collect_set("address").alias("_known"))
    )
    # Rows without such texts, most of the log, take no part in the join.
    with_texts = rows.where(F.size("_texts") > 0).join(held, "_texts", "left")
    with_texts = with_texts.withColumn("_rewritten", rewritten("_texts", F.coalesce("_known", F.array().cast("array<string>"))))
    without = rows.where(F.size("_texts") == 0).withColumn("_rewritten", F.col("_texts"))
    rows = with_texts.drop("_known").unionByName(without).withColumn("_pseudonyms", pseudonyms("_names"))

    name = lambda value: _swapped(value, "_names", "_pseudonyms")
    text = lambda value: _swapped(value, "_texts", "_rewritten")
    changed = {"source_ip_address": name(F.col("source_ip_address")), **{c: text(F.col(c)) for c in plain}}
    for column, fields, swap in [*((c, f, name) for c, f in names.items()), ("response", replies, text)]:
        changed[column] = F.col(column)
        for f in fields:
            changed[column] = changed[column].withField(f, swap(F.col(f"{column}.{f}")))
    changed["request_params"] = F.transform_values(
        "request_params",
        lambda k, v: F.when(in_folder(k, v), F.concat(text(piece(v, 1)), name(piece(v, 2)), text(piece(v, 3)))).otherwise(text(v)),
    )
    return rows.withColumns(changed).select(*df.columns)


def write_pseudonymised(df: DataFrame, path: str, secret: str) -> None:
    """Write the pseudonymised log stored by event_date, replacing an earlier copy entirely."""
    land_by_date(pseudonymised(df, secret), path)
