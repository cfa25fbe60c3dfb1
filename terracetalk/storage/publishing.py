"""Commit output directories without a directory rename, which is not atomic on object stores.

Part files are written to their final location, followed by a small success marker that lists them.
A directory without the marker is uncommitted, regardless of its contents.
"""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from terracetalk.storage.files import Folder

SUCCESS_MARKER = "_SUCCESS"
# Files from aborted attempts are quarantined here. Readers skip names with a leading underscore.
ABANDONED = "_abandoned"

_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def is_published(folder: Folder, name: str) -> bool:
    return folder.exists(f"{name}/{SUCCESS_MARKER}")


class PendingOutput:
    """An uncommitted output subdirectory ``name`` that accepts any number of appends.

    Files left by an aborted attempt are quarantined individually on initialization, and files from
    a failed write are quarantined when it fails. A committed directory is never modified.
    """

    def __init__(self, folder: Folder, name: str) -> None:
        if is_published(folder, name) or folder.is_file(name):
            raise FileExistsError(f"{folder / name} already exists")
        self.folder, self.name = folder, name
        self._set_aside(folder.files_below(name))

    def add(self, writer: DataFrameWriter) -> None:
        existing_parts = set(self.parts())
        try:
            writer.options(**_NO_SUCCESS_MARKER_OPTIONS).save(
                self.folder / self.name, mode="append"
            )
        except Exception:
            self._set_aside(
                [
                    f"{self.name}/{part}"
                    for part in self.parts()
                    if part not in existing_parts
                ]
            )
            raise

    def parts(self, subpath: str = "") -> list[str]:
        """List the files visible to readers, as paths relative to the output directory."""
        if self.folder.is_file(f"{self.name}{subpath}"):
            return [subpath.removeprefix("/")]
        entries = self.folder.names(f"{self.name}{subpath}")
        visible = (entry for entry in entries if not entry.startswith(("_", ".")))
        return [part for entry in visible for part in self.parts(f"{subpath}/{entry}")]

    def _set_aside(self, files: list[str]) -> None:
        quarantine_dir = f"{ABANDONED}/{uuid.uuid4().hex}"
        for file in files:
            self.folder.rename(file, f"{quarantine_dir}/{file}")


def publish(
    writer: DataFrameWriter,
    folder: Folder,
    name: str,
    get_metadata: Callable[[], dict] = dict,
) -> dict:
    """Write the :class:`PendingOutput` ``name``, then commit it with a success marker.

    Returns the marker's contents: the ``parts`` list and the result of ``get_metadata``.
    """
    output = PendingOutput(folder, name)
    output.add(writer)
    marker = {**get_metadata(), "parts": output.parts()}
    folder.write_text(f"{name}/{SUCCESS_MARKER}", json.dumps(marker))
    return marker


def read_marker(folder: Folder, name: str) -> dict:
    """Return the metadata written by :func:`publish`, or ``{}`` for Spark's own empty marker."""
    return json.loads(folder.read_text(f"{name}/{SUCCESS_MARKER}") or "{}")


def read_or_compute(
    spark: SparkSession, folder: Folder, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the Parquet table ``name``, first computing and publishing it if it is not committed."""
    if not is_published(folder, name):
        publish(compute().write.format("parquet"), folder, name)
    return spark.read.parquet(folder / name)
