"""Removing people from stored response bodies.

A body holds people in three places: as users of its bookmarks, and by name in the
stars and coloured stars of its entries.  Their elements are cut out of the JSON
text, so that all the rest stays as it was, down to the spelling of numbers.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# where the lists of people's elements lie: keys of objects, elements of arrays, and
# last which count they belong to and the field that names a person
PLACES = {"bookmarks": ("bookmarks", "user"),
          "entries": [{"stars": ("stars", "name"), "colored_stars": [{"stars": ("stars", "name")}]}]}
_EDITED = "body string, bookmarks_removed bigint, stars_removed bigint"
_SPACES = frozenset(" \t\n\r")
_SPACE = re.compile(r"[ \t\n\r]*")


def _not_json(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


# numbers are never looked at, so they may be of any length
_PARSER = json.JSONDecoder(parse_int=len, parse_float=len, parse_constant=_not_json)


def _skip_space(text: str, at: int) -> int:
    return _SPACE.match(text, at).end() if text[at:at + 1] in _SPACES else at


def _next(text: str, end: int) -> int:
    """Where the next value or key begins after one that ends at ``end``, or
    the bracket that closes them."""
    at = _skip_space(text, end)
    return _skip_space(text, at + 1) if text[at] == "," else at


class _Edit:
    """The changes that take ``users`` out of one valid JSON text, found in one
    walk that parses each value once."""

    def __init__(self, text: str, users: Collection[str]):
        self.text, self.users = text, users
        self.changes: list[tuple[int, int, str]] = []
        self.removed = {"bookmarks": 0, "stars": 0}

    def walk(self, at: int, places: dict | list | tuple | None) -> int:
        """Look through the value that begins at ``at``; returns its end."""
        text, first = self.text, self.text[at]
        if isinstance(places, dict) and first == "{":
            at = _skip_space(text, at + 1)
            while text[at] != "}":
                key, at = _PARSER.raw_decode(text, at)
                at = _skip_space(text, _skip_space(text, at) + 1)
                at = _next(text, self.walk(at, places.get(key)))
            return at + 1
        if isinstance(places, list) and first == "[":
            at = _skip_space(text, at + 1)
            while text[at] != "]":
                at = _next(text, self.walk(at, places[0]))
            return at + 1
        if isinstance(places, tuple) and first == "[":
            return self._filter(at, *places)
        return _PARSER.raw_decode(text, at)[1]

    def _filter(self, start: int, count: str, field: str) -> int:
        text, users, kept, gone = self.text, self.users, [], 0
        at = _skip_space(text, start + 1)
        while text[at] != "]":
            element, end = _PARSER.raw_decode(text, at)
            name = element.get(field) if isinstance(element, dict) else None
            if isinstance(name, str) and name in users:
                gone += 1
            else:
                kept.append((at, end))
            at = _next(text, end)
        if gone:
            self.changes.append((start, at + 1, "[" + ",".join([text[a:b] for a, b in kept]) + "]"))
            self.removed[count] += gone
        return at + 1


def _holds_name(text: str, users: Collection[str]) -> bool:
    """Whether broken text names a user, be it with escaped characters."""
    plain = re.sub(r"\\u([0-9a-fA-F]{4})", lambda code: chr(int(code[1], 16)), text)
    plain = plain.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    return any(user in text or user in plain for user in users)


def erase_from_body(text: str, users: Collection[str]) -> tuple[str, int, int] | None:
    """The body without ``users``, and how many bookmarks and stars went; None
    if it stays as it is.  Text that isn't exactly one JSON value can't be cut
    reliably: it becomes empty if it names a user."""
    begin = _skip_space(text, 0)
    try:
        _, end = _PARSER.raw_decode(text, begin)
        broken = _skip_space(text, end) < len(text)
    except (ValueError, RecursionError):
        broken = True
    if broken:
        return ("", 0, 0) if _holds_name(text, users) else None
    edit = _Edit(text, users)
    edit.walk(begin, PLACES)
    if not edit.changes:
        return None
    parts, done = [], 0
    for start, end, new in edit.changes:  # in the order of the text
        parts += [text[done:start], new]
        done = end
    return "".join(parts) + text[done:], edit.removed["bookmarks"], edit.removed["stars"]


def _may_name(body: Column, users: Collection[str]) -> Column:
    """Whether a body can name a user: in plain text or with an escape."""
    found = F.contains(body, F.lit("\\"))
    for user in users:
        found = found | F.contains(body, F.lit(user))
    return found


def erase_users(responses: DataFrame, users: Collection[str]) -> DataFrame:
    """All rows of ``responses``, with ``users`` removed from ``body``, and the
    columns ``bookmarks_removed`` and ``stars_removed``, null where a body stays as it is.

    Names are compared exactly.  Only bodies that can name a user leave the JVM;
    rows stay where they lie."""
    wanted = frozenset(users)
    if not wanted or "" in wanted:
        raise ValueError("give at least one user, and no empty name")

    @F.pandas_udf(_EDITED)
    def edited(bodies: pd.Series) -> pd.DataFrame:
        found = [(body and erase_from_body(body, wanted)) or (None, None, None) for body in bodies]
        return pd.DataFrame(found, columns=["body", "bookmarks_removed", "stars_removed"]).astype(
            {"body": object, "bookmarks_removed": "Int64", "stars_removed": "Int64"})

    rows = responses.withColumn("_edited", edited(F.when(_may_name(F.col("body"), wanted), F.col("body"))))
    return rows.withColumn("body", F.coalesce("_edited.body", "body")).select(
        *responses.columns, "_edited.bookmarks_removed", "_edited.stars_removed")
