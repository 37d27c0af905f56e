"""Versioned output folders that reruns can replace without exposing partial results.

For readers using this library, each run writes `<root>/edition-<number>` and then marks it as
published; the current version is the highest-numbered published one. For external readers,
`publish_and_swap` keeps the latest output at a fixed path. Previous versions are retained until
their owner deletes them.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import SparkSession

from coursemart.sources import files

_PUBLISHED_MARKER = "_PUBLISHED"
_VERSIONS_SUFFIX = ".editions"


def _list_version_numbers(spark: SparkSession, root: str) -> list[int]:
    matches = (
        re.fullmatch(r"edition-(\d+)", name) for name in files.list_folder(spark, root)
    )
    return sorted(int(match[1]) for match in matches if match)


def _folder(root: str, version: int) -> str:
    return f"{root}/edition-{version:06d}"


def publish(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Call `write` on a new folder, publish it as the current version and return its path."""
    folder = _folder(root, max(_list_version_numbers(spark, root), default=0) + 1)
    write(folder)
    files.create_text(spark, f"{folder}/{_PUBLISHED_MARKER}", "")
    return folder


def get_current_version(spark: SparkSession, root: str) -> str:
    """Return the path of the latest published version under `root`."""
    for version in reversed(_list_version_numbers(spark, root)):
        if files.exists(spark, f"{_folder(root, version)}/{_PUBLISHED_MARKER}"):
            return _folder(root, version)
    raise FileNotFoundError(f"Nothing has been published under {root}.")


def publish_and_swap(
    spark: SparkSession, folder: str, write: Callable[[str], None]
) -> str:
    """Call `write` on a new folder, swap it in at `folder` and return that path.

    The previous version is archived in `<folder>.editions`. The swap takes two renames, so readers
    may briefly find no folder, but never a mix of versions. Raises `FileExistsError` if `folder`
    is non-empty and is not a published version.
    """
    folder, root = folder.rstrip("/"), f"{folder.rstrip('/')}{_VERSIONS_SUFFIX}"
    if (
        entries := files.list_folder(spark, folder)
    ) and _PUBLISHED_MARKER not in entries:
        raise FileExistsError(f"{folder} holds files that are no earlier delivery.")
    version_folder = publish(spark, root, write)
    if files.exists(spark, folder):
        files.rename(
            spark, folder, _folder(root, _list_version_numbers(spark, root)[-1] + 1)
        )
    files.rename(spark, version_folder, folder)
    return folder


def list_previous_versions(spark: SparkSession, target: str) -> list[str]:
    """List the non-current folders left by `publish` or `publish_and_swap` runs for `target`."""
    target = target.rstrip("/")
    versions, archived = (
        [_folder(root, version) for version in _list_version_numbers(spark, root)]
        for root in (target, target + _VERSIONS_SUFFIX)
    )
    current = [
        path for path in versions if files.exists(spark, f"{path}/{_PUBLISHED_MARKER}")
    ][-1:]
    return [path for path in versions if path not in current] + archived
