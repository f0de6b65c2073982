"""File system operations for restartable writes on any Hadoop-compatible storage."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from celltrail.stand_ins import encode_partition_value


def generate_unique_name() -> str:
    """Generate a name that is unique across runs and valid for a folder or a database."""
    return f"celltrail_{uuid.uuid4().hex}"


class Folder:
    """A folder containing data files and small JSON metadata files ("notes")."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, as reported by a catalog."""
        return self._files.makeQualified(self._root).toString()

    def exists(self, relative_path: str = "") -> bool:
        """Return whether this folder, or the given path under it, exists."""
        return self._files.exists(self._under(relative_path))

    def is_file(self) -> bool:
        """Return whether the path points to a file."""
        return self._files.isFile(self._root)

    def until_exit(self) -> "Folder":
        """Create a uniquely named temporary subfolder that is deleted on application exit."""
        temp_folder = self / generate_unique_name()
        self._files.mkdirs(temp_folder._root)
        self._files.deleteOnExit(temp_folder._root)
        return temp_folder

    @contextmanager
    def temporary(self) -> Iterator["Folder"]:
        """Yield a uniquely named temporary subfolder and delete it if the block succeeds.

        The subfolder is kept on failure because the next run may need it for recovery.
        """
        temp_folder = self / generate_unique_name()
        yield temp_folder
        self._files.delete(temp_folder._root, True)

    def read_note(self, name: str) -> dict | None:
        """Read the named metadata file, or return None if it does not exist."""
        path = self._note_path(name)
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def note_names(self) -> list[str]:
        """Return the sorted names of the folder's metadata files."""
        entries = self._files.listStatus(self._root) if self.exists() else []
        filenames = (entry.getPath().getName() for entry in entries)
        return sorted(
            unquote(name[1:-5]) for name in filenames if name.endswith(".json")
        )

    def add_note(self, name: str, content: dict) -> None:
        """Atomically write a metadata file, which must not already exist."""
        temp_path = self._note_path(name, "draft")
        self._write(temp_path, json.dumps(content).encode())
        self._rename(temp_path, self._note_path(name))

    def add_file(self, name: str, content: bytes) -> str:
        """Write a small file and return its fully qualified URI."""
        self._write(self._under(name), content)
        return (self / name).uri

    def move_note(self, name: str, target: "Folder", new_name: str) -> None:
        """Atomically move a metadata file to `target`, renaming it to `new_name`."""
        self._files.mkdirs(target._root)
        self._rename(self._note_path(name), target._note_path(new_name))

    def names_in(self, subfolder: str) -> Iterator[str]:
        """Yield the entry names in a subfolder, if it exists, skipping those hidden from Spark."""
        if self.exists(subfolder):
            for entry in self._files.listStatus(self._under(subfolder)):
                if not (name := entry.getPath().getName()).startswith(("_", ".")):
                    yield name

    def subfolders(self, depth: int) -> list[str]:
        """Return the relative paths of the `name=value` partition folders at the given depth."""
        paths = [""]
        for _ in range(depth):
            paths = [
                f"{parent}{name}/"
                for parent in paths
                for name in self.names_in(parent)
                if "=" in name
            ]
        return [path.rstrip("/") for path in paths]

    def move_data_files(self, subfolder: str, target: "Folder") -> None:
        """Move the data files of a subfolder to the subfolder of the same name under `target`."""
        self._files.mkdirs(target._under(subfolder))
        for name in self.names_in(subfolder):
            self._rename(
                self._under(f"{subfolder}/{name}"), target._under(f"{subfolder}/{name}")
            )

    def _under(self, relative_path: str):
        return self._to_path(f"{self.path}/{relative_path}")

    def _note_path(self, name: str, suffix: str = "json"):
        # The underscore prefix hides metadata files from Spark's file listing.
        return self._under(f"_{quote(encode_partition_value(name), safe='')}.{suffix}")

    def _write(self, path, content: bytes) -> None:
        stream = self._files.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _rename(self, source, destination) -> None:
        if not self._files.rename(source, destination):
            raise OSError(
                f"could not move {source.toString()} to {destination.toString()}"
            )
