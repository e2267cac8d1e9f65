"""Atomic writes without a table format.

Each write goes to a new subfolder, a *part*, named for the range of loads that it covers. A part
is committed by creating its schema file, which is written last. A newer part supersedes older
ones in its range. Nothing is overwritten, so concurrent readers are unaffected and an interrupted
job leaves the previous state intact. Each folder supports only one writer at a time.

For external tools, the last file by name in ``_versions`` is a manifest of the active parts, one
per line.
"""

import json
import math
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tapeworks.storage.folder import Folder, OwnFolder

_PART_NAME = re.compile(r"(?:loads|whole)-(\d+)-(\d+)-[0-9a-f]+")
_SCHEMA_FILE = "_schema.json"
# Group parts into subfolders by last load ID, so listings stay small for long-running streams.
_LOADS_PER_GROUP = 256

Save = Callable[[str], object]


class Part(NamedTuple):
    """A subfolder containing the rows of loads ``first`` through ``last``, inclusive."""

    last: int
    first: int
    name: str
    path: str

    @property
    def is_replacement(self) -> bool:
        """Whether the part was written as a full replacement rather than as a load."""
        return "/whole-" in self.name


class Parts:
    """Lists and commits the parts in one output folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def current(self, before: float = math.inf) -> Iterator[Part]:
        """Yield the committed parts that cover the load IDs below ``before``, newest first."""
        for group in self._shelves():
            if int(group) * _LOADS_PER_GROUP >= before:
                continue
            for part in self._parts_on(group):
                if part.last < before and self._folder.exists(
                    f"{part.name}/{_SCHEMA_FILE}"
                ):
                    before = part.first
                    yield part

    def newest(self) -> Part:
        """Return the most recently committed part."""
        for part in self.current():
            return part
        raise FileNotFoundError(f"nothing has been written to {self._folder.path}")

    def next_load(self) -> int:
        """Return the ID following the last committed load, or 0 if there is none."""
        return next((part.last + 1 for part in self.current()), 0)

    def obsolete(self) -> list[Part]:
        """Return superseded and orphaned parts, which a retention job may delete.

        The state before the last load is retained, because a stream reads it to replay that load.
        """
        last_load_id = self.next_load() - 1
        retained_parts = {
            *self.current(before=last_load_id + 1),
            *self.current(before=last_load_id),
        }
        parts = [part for group in self._shelves() for part in self._parts_on(group)]
        return [
            part
            for part in parts
            if part.last <= last_load_id and part not in retained_parts
        ]

    def schema(self, part: Part) -> StructType:
        """Return the schema the part was written with, even if the part is empty."""
        schema_json = self._folder.read_text(f"{part.name}/{_SCHEMA_FILE}")
        return StructType.fromJson(json.loads(schema_json))

    def size(self, part: Part) -> int:
        """Return the total size of the part's files in bytes."""
        return self._folder.size(part.name)

    def announce(self) -> None:
        """Write a manifest of the active parts to ``_versions``, unless the latest load has one."""
        parts = list(self.current())
        manifest_path = f"_versions/{parts[0].last:012d}.txt"
        if not self._folder.exists(manifest_path):
            self._folder.create_text(
                manifest_path, "".join(f"{part.name}\n" for part in reversed(parts))
            )

    def replace(self, save: Save, schema: StructType) -> str:
        """Use ``save`` to write a part that supersedes all others, and return its path."""
        return self._publish("whole", save, schema, 0, self.next_load()).path

    def add(
        self, save: Save, schema: StructType, first_load_id: int, last_load_id: int
    ) -> OwnFolder:
        """Use ``save`` to write a part for a range of loads, and return its folder."""
        return self._publish("loads", save, schema, first_load_id, last_load_id)

    def _publish(
        self,
        kind: str,
        save: Save,
        schema: StructType,
        first_load_id: int,
        last_load_id: int,
    ) -> OwnFolder:
        prefix = (
            f"{last_load_id // _LOADS_PER_GROUP}/{kind}-{first_load_id}-{last_load_id}"
        )
        part_folder = OwnFolder(self._spark, f"{self._folder.path}/{prefix}")
        save(part_folder.path)
        part_folder.create_text(_SCHEMA_FILE, schema.json())
        self.announce()
        return part_folder

    def _shelves(self) -> list[str]:
        return sorted(
            filter(str.isdecimal, self._folder.names()), key=int, reverse=True
        )

    def _parts_on(self, group: str) -> list[Part]:
        parts = []
        for match in filter(None, map(_PART_NAME.fullmatch, self._folder.names(group))):
            name, (first_load_id, last_load_id) = f"{group}/{match[0]}", map(
                int, match.groups()
            )
            parts.append(
                Part(last_load_id, first_load_id, name, f"{self._folder.path}/{name}")
            )
        return sorted(parts, key=lambda part: (-part.last, part.first))
