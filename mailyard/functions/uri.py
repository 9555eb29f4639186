"""File URI expressions: bucket and object key, scheme, class folder."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# URIs of objects in a bucket: s3, s3a and s3n schemes, bucket up to the next '/'.
_BUCKET_URI = r"^s3[an]?://([^/]*)(/(.*))?$"


def bucket(uri: Column) -> Column:
    """Bucket of an object-store URI, else 'not-supported'."""
    return F.when(uri.rlike(_BUCKET_URI), F.regexp_extract(uri, _BUCKET_URI, 1)).otherwise(
        F.lit("not-supported"))


def object_key(uri: Column) -> Column:
    """Object key of an object-store URI (all after the bucket's '/'), else the whole URI."""
    return F.when(uri.rlike(_BUCKET_URI), F.regexp_extract(uri, _BUCKET_URI, 3)).otherwise(uri)


def scheme(uri: Column) -> Column:
    """Text before the first ':'."""
    return F.substring_index(uri, ":", 1)


# Folders that hold the class folders of landed event files, unless a caller names others.
ROOT_FOLDERS = ("landing", "inbox")


def _below_root(roots: Sequence[str], rest: str) -> str:
    return "/(?:" + "|".join(re.escape(r.strip("/")) for r in roots) + ")" + rest


def class_folder(uri: Column, roots: Sequence[str] = ROOT_FOLDERS) -> Column:
    """The path segment after the root folder of landed files (the class folder)."""
    return F.nullif(F.regexp_extract(uri, _below_root(roots, "/([^/]+)/"), 1), F.lit(""))


def is_nested(uri: Column, roots: Sequence[str] = ROOT_FOLDERS) -> Column:
    """True when a folder sits between the class folder and the file name."""
    return uri.rlike(_below_root(roots, "/[^/]+/.+/[^/]+$"))
