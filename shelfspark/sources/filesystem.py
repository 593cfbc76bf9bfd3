"""Small-file I/O and folder listings on any file system Spark is configured for."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession

MAX_HIDDEN_BYTES = 64 << 20


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A path on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports file paths."""
        filesystem, path = self._resolve()
        return filesystem.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        filesystem, path = self._resolve()
        return filesystem.exists(path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        filesystem, path = self._resolve()
        return filesystem.isFile(path)

    def names(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it does not exist."""
        filesystem, path = self._resolve()
        if not filesystem.exists(path):
            return []
        return [status.getPath().getName() for status in filesystem.listStatus(path)]

    def hidden_files(
        self, suffix: str = "", nested: bool = False
    ) -> list[tuple[str, int, bytes]]:
        """Return the path, modification time in milliseconds and content of each hidden file.

        Spark readers skip names that start with ``_`` or ``.``. With ``nested``, the search is
        recursive and includes all files under hidden folders. These files can only be read on the
        driver, so their total size is capped.

        Raises:
            ValueError: If the total size exceeds ``MAX_HIDDEN_BYTES``. The message lists the files.
        """
        filesystem, _ = self._resolve()

        def glob_statuses(pattern: str) -> Any:
            return (
                filesystem.globStatus(Location(self.spark, pattern)._resolve()[1]) or ()
            )

        statuses, dir_glob = {}, escape_glob(self.path)
        while dir_glob:
            for match in glob_statuses(f"{dir_glob}/[_.]*{suffix}"):
                if nested or match.isFile():
                    file_iterator = filesystem.listFiles(match.getPath(), True)
                    while file_iterator.hasNext():
                        status = file_iterator.next()
                        statuses[status.getPath().toString()] = status
            dir_glob = (
                f"{dir_glob}/*"
                if nested and len(glob_statuses(f"{dir_glob}/*/*"))
                else None
            )
        if sum(status.getLen() for status in statuses.values()) > MAX_HIDDEN_BYTES:
            raise ValueError(
                f"Spark cannot read these files; rename them: {', '.join(statuses)}"
            )
        return [
            (
                path,
                status.getModificationTime(),
                Location(self.spark, path).read_bytes(),
            )
            for path, status in statuses.items()
        ]

    def require_replaceable(self) -> None:
        """Raise ``FileExistsError`` if this path contains anything other than Spark output files."""
        filesystem, path = self._resolve()
        if not filesystem.exists(path):
            return
        _, pattern = Location(
            self.spark, f"{escape_glob(self.path)}/{{part-*,_*,.*.crc}}"
        )._resolve()
        if len(filesystem.listStatus(path)) > len(filesystem.globStatus(pattern) or ()):
            raise FileExistsError(
                f"{self.path} holds other files than an earlier export."
            )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        filesystem, path = self._resolve()
        return filesystem.getContentSummary(path).getLength()

    def read_bytes(self) -> bytes:
        """Read a small file into driver memory."""
        filesystem, path = self._resolve()
        stream = filesystem.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        return json.loads(self.read_bytes())

    def write_json(self, content: Any) -> None:
        """Create or overwrite a small JSON file."""
        filesystem, path = self._resolve()
        stream = filesystem.create(path, True)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()

    def publish_json(self, content: Any) -> None:
        """Create a JSON file by renaming a temporary file, so readers never see a partial write."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        temp_file.write_json(content)
        filesystem, path = self._resolve()
        if filesystem.exists(path) or not filesystem.rename(
            temp_file._resolve()[1], path
        ):
            raise FileExistsError(f"Another job has written {self.path}.")


class TempFolderManager:
    """Allocates uniquely named folders and cleans up only the folders it allocated."""

    def __init__(self) -> None:
        self._made: dict[str, Location] = {}

    def new(self, parent: Location, prefix: str) -> str:
        """Register and return a unique folder name under ``parent``."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made[name] = parent / name
        return name

    def remove_except(self, retained_names: set[str]) -> None:
        """Delete the folders allocated by this instance, except those in ``retained_names``."""
        for name in self._made.keys() - retained_names:
            filesystem, path = self._made.pop(name)._resolve()
            filesystem.delete(path, True)
