"""Directory operations on any file system accessible to the Spark session."""

import string
from collections.abc import Iterator
from contextlib import closing
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Entry names are resolved relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        # PySpark has no file system API, so use Spark's underlying Hadoop client.
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._at("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def is_mounted(self) -> bool:
        """Whether the directory is accessed through the local file system."""
        return self._system.getUri().getScheme() == "file"

    def exists(self, name: str = "") -> bool:
        """Return whether an entry exists, or the directory itself if no name is given."""
        return self._system.exists(self._at(name))

    def entries(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, excluding those hidden from Spark."""
        if not self.exists(name):
            return []
        statuses = self._system.listStatus(self._at(name))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch as one string to avoid three JVM calls per entry; streaming output has many entries.
        path_seq = getattr(
            self._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray(paths)
        names = (
            path.rpartition("/")[2]
            for path in path_seq.mkString("\0").split("\0")
            if path
        )
        return sorted(entry for entry in names if not entry.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._system.getContentSummary(self._at("")).getLength()

    def read(self, name: str, n_bytes: int = 2**20) -> bytes:
        """Read up to `n_bytes` from the start of a file, decompressing it if Spark would."""
        codec_factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._system.getConf()).getCodec(self._at(name))
        stream = self._system.open(self._at(name))
        try:
            stream = codec.createInputStream(stream) if codec else stream
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def chunks(self, name: str, n_bytes: int = 2**20) -> Iterator[bytes]:
        """Yield a file's raw bytes in chunks of up to `n_bytes`."""
        with closing(self._system.open(self._at(name))) as stream:
            while chunk := stream.readNBytes(n_bytes):
                yield bytes(chunk)

    def make(self, name: str = "") -> None:
        """Create a subdirectory and any missing parents."""
        self._system.mkdirs(self._at(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.exists(new_name) or not self._system.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")

    def publish(self, name: str, text: str) -> None:
        """Write a small file atomically by renaming a temporary file."""
        temp_name = f".{name}.draft"
        stream = self._system.create(self._at(temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)


def arrow_location(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI, which may contain non-ASCII text, to an Arrow file system and path."""
    return FileSystem.from_uri(quote(uri, safe=string.punctuation))


def python_can_open(uri: str) -> bool:
    """Return whether Arrow can access a file, so Python tasks can read it without Spark."""
    try:
        filesystem, path = arrow_location(uri)
        return filesystem.get_file_info(path).is_file
    except (OSError, pa.ArrowException):
        return False


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with FileExistsError if the output path already exists."""
    if Folder(spark, path).exists():
        raise FileExistsError(f"the output {path} already exists")
