"""Commit log that atomically makes written files visible to readers.

Overwriting a folder in place deletes the old rows before the new ones are fully written. Jobs therefore write to a
new folder and then commit a small JSON entry that references it. Until that commit, readers see the old files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from layerload.errors import ConcurrentWriteError
from layerload.sources import files

_FOLDER_NAME_GLOB = "v????????T??????-????????????"


def new_folder_name() -> str:
    """Generate a unique folder name that sorts by creation time."""
    return f"v{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def find_unreferenced_folders(
    spark: SparkSession, parent: str, referenced: Collection[str]
) -> list[str]:
    """Return the unreferenced folders or partitions under ``parent``, among those named by ``new_folder_name``."""
    partially_referenced = {folder.rpartition("/")[0] for folder in referenced}
    candidates = []
    for name in files.list_child_names(spark, parent, _FOLDER_NAME_GLOB):
        folder = f"{parent}/{name}"
        if folder in partially_referenced:
            candidates += [
                f"{folder}/{partition}"
                for partition in files.list_child_names(spark, folder, "*=*")
            ]
        else:
            candidates.append(folder)
    return [folder for folder in candidates if folder not in referenced]


class Ledger:
    """Versioned JSON commit log under ``root/_ledger``. The highest version is current; 0 means no commits yet."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = f"{root}/_ledger"

    def latest_version(self) -> int:
        name = files.last_child_name(self._spark, self._folder, "[0-9]*.json")
        return int(name.removesuffix(".json")) if name else 0

    def read(self, version: int) -> dict:
        return json.loads(
            files.read_text(self._spark, f"{self._folder}/{version:012d}.json")
        )

    def add(self, version: int, entry: dict) -> None:
        if not files.create_text_atomically(
            self._spark,
            self._folder,
            f"{version:012d}.json",
            json.dumps(entry, indent=1),
        ):
            raise ConcurrentWriteError(
                f"another writer has published version {version} in {self._folder}"
            )
