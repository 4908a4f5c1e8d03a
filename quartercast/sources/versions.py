"""Replace stored results atomically by writing a new version and then committing it.

Each write goes to a new ``version=N`` directory and is committed with a small metadata file. Readers use the
latest directory with that file, so a failed job neither corrupts the previous result nor exposes partial output.
A hint file points to the latest version, so it can be found without listing all versions.
Versions are never deleted here. Only one writer per directory is supported at a time.
"""

import json
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from quartercast.sources.files import FileSystem

VERSION = "version"
NOTES_FILE = "_complete.json"
HINT_FILE = "_latest"


class Version(NamedTuple):
    """The directory and metadata of a committed version."""

    path: str
    notes: dict[str, Any]


class VersionedFolder:
    """A directory holding the version history of a table or model."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self.files = FileSystem(spark)

    def _numbers(self) -> list[int]:
        names = self.files.names(self.path, f"{VERSION}=")
        return sorted(int(name.partition("=")[2]) for name in names)

    def _recent_numbers(self) -> list[int]:
        """Return version numbers from the hinted version onward, or all of them if the hint is missing or invalid."""
        hinted_version, terminator, _ = self.files.read_hint(
            f"{self.path}/{HINT_FILE}"
        ).partition(";")
        if not terminator or not self.files.exists(
            f"{self.path}/{VERSION}={hinted_version}/{NOTES_FILE}"
        ):
            return self._numbers()
        version_numbers = [int(hinted_version)]
        while self.files.exists(f"{self.path}/{VERSION}={version_numbers[-1] + 1}"):
            version_numbers.append(version_numbers[-1] + 1)
        return version_numbers

    def before(self, folder: str) -> list[str]:
        """Return all version directories older than ``folder``, including uncommitted ones."""
        folders = [f"{self.path}/{VERSION}={number}" for number in self._numbers()]
        return folders[: folders.index(folder)]

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        for number in reversed(self._recent_numbers()):
            folder = f"{self.path}/{VERSION}={number}"
            if self.files.exists(f"{folder}/{NOTES_FILE}"):
                return Version(
                    folder, json.loads(self.files.first_line(f"{folder}/{NOTES_FILE}"))
                )
        return None

    def notes(self) -> dict[str, Any]:
        """Return the latest commit's metadata, or an empty dict if nothing has been committed."""
        version = self.latest()
        return version.notes if version else {}

    def next_folder(self) -> str:
        """Return the next version's path, numbered after all existing versions, including uncommitted ones."""
        return f"{self.path}/{VERSION}={max(self._recent_numbers(), default=0) + 1}"

    def complete(self, folder: str, notes: dict[str, Any]) -> Version:
        """Commit a version, assigning a unique commit ID (``stamp``) that stays valid if the directory moves."""
        version = Version(folder, notes | {"stamp": uuid4().hex})
        self.files.write_line(f"{folder}/{NOTES_FILE}", json.dumps(version.notes))
        self.files.write_hint(
            f"{self.path}/{HINT_FILE}", folder.rpartition("=")[2] + ";"
        )
        return version
