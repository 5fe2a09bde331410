"""URL-derived keys.

Articles are keyed by their *hier part*: the URL without its leading
lower-case ``http`` or ``https`` scheme name, keeping ``://``, so that the
``http`` and ``https`` forms of one article share a key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hier_part(url: Column) -> Column:
    """``https://host/path?q`` -> ``://host/path?q``; case, query, fragment
    and trailing slash are kept and ``HTTPS://`` stays unchanged."""
    return F.regexp_replace(url, r"^https?", "")


def path_hier_part(domain: str, path: Column) -> Column:
    """Key of a page-view path on ``domain``: ``://<domain><path>`` with the
    path cut before its first ``?``."""
    return F.concat(F.lit("://" + domain), F.substring_index(path, "?", 1))


def host_of(key: Column, stops: str = "/") -> Column:
    """Host part of a hier part: the text after ``://`` up to the first of
    the ``stops`` characters."""
    stop_class = "".join("\\" + c for c in stops)
    return F.regexp_extract(key, r"^[^:]*://([^" + stop_class + r"]*)", 1)


def encode_uri_component(url: Column) -> Column:
    """Percent-encode every UTF-8 byte outside ``A-Z a-z 0-9 - _ . ! ~ * ' ( )``
    with upper-case hex, a space becoming ``%20``.

    Spark's ``url_encode`` is form encoding: it writes a space as ``+`` and
    escapes ``! ' ( ) ~``; those differences are undone here.  A literal ``+``
    is encoded as ``%2B`` by ``url_encode``, so turning ``+`` into ``%20`` is
    safe.
    """
    enc = F.url_encode(url)
    for escaped, plain in (("+", "%20"), ("%21", "!"), ("%27", "'"),
                           ("%28", "("), ("%29", ")"), ("%7E", "~")):
        enc = F.replace(enc, F.lit(escaped), F.lit(plain))
    return enc


def share_count_object_key(service: Column, url: Column) -> Column:
    """Storage key of a per-article response:
    ``share-count/service=<service>/<encoded url>``."""
    return F.concat(F.lit("share-count/service="), service, F.lit("/"),
                    encode_uri_component(url))
