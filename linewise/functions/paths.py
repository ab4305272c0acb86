"""Paths in a hierarchy, held as lists of names."""

import hashlib
import string
from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    regexp_extract,
    regexp_replace,
    split,
    transform,
    translate,
    when,
)

ROOT = "/"


def format_path(names: Column) -> Column:
    """Join the names with slashes; a first name of ``/`` does not double the leading slash."""
    return regexp_replace(array_join(names, "/"), r"\A//", "/")


def path_prefixes(names: Column) -> Column:
    """List the non-empty prefixes of a path, shortest first."""
    return transform(names, lambda _, index: F.slice(names, 1, index + 1))


def hash_path_prefixes(names: Sequence[str]) -> tuple[bytes, list[tuple[bytes, int]]]:
    """Identify the nodes of a path in time linear in its length, for use inside a task.

    Returns:
        The path as ``format_path`` spells it, and for each prefix, shortest first, a 128-bit hash
        of its own spelling and the number of bytes which that takes.
    """
    text = "/".join(names).encode()
    ends = (end - 1 for end in accumulate(len(name.encode()) + 1 for name in names))
    if text.startswith(b"//"):
        text, ends = text[1:], (max(end - 1, len(ROOT)) for end in ends)
    digest = hashlib.blake2b(digest_size=16)
    nodes = []
    for start, end in pairwise([0, *ends]):
        digest.update(text[start:end])
        nodes.append((digest.digest(), end))
    return text, nodes


def url_components(url: Column) -> Column:
    """List the lower-cased host and the path steps of an HTTP(S) URL; null for other text."""
    scheme = r"\A(?i:https?)://"
    parts = array_remove(split(regexp_extract(url, scheme + "([^?#]*)", 1), "/"), "")

    def fold_host(part: Column, index: Column) -> Column:
        lowered = translate(part, string.ascii_uppercase, string.ascii_lowercase)
        return when(index == 0, lowered).otherwise(part)

    return when(url.rlike(scheme), transform(parts, fold_host))
