"""File operations on any Spark-supported file system, using the Hadoop FileSystem API."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


class Folder:
    """A folder with atomic file writes, so readers never see a partially written file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_class = self._hadoop("fs.Path")
        self._fs = self._path_class(self.path).getFileSystem(self._configuration)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme that executors require."""
        return self._fs.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        statuses = self._fs.globStatus(self._at(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def size(self, name: str) -> int:
        return self._fs.getFileStatus(self._at(name)).getLen()

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str, replace: bool = True) -> None:
        with self._publishing(name, replace) as stream:
            stream.write(text.encode())

    def concatenate(self, name: str, header: str, part_paths: Iterable[str]) -> None:
        """Stream a header and the part files into one file, without loading them into memory."""
        copy_bytes = self._hadoop("io.IOUtils").copyBytes
        with self._publishing(name, replace=True) as stream:
            stream.write(header.encode())
            for part_path in map(self._path_class, part_paths):
                with closing(self._fs.open(part_path)) as source:
                    copy_bytes(source, stream, _COPY_BUFFER_BYTES)

    def move(self, old_name: str, new_name: str, replace: bool = False) -> None:
        src, dst = self._at(old_name), self._at(new_name)
        if not self._fs.exists(dst):
            if not self._fs.rename(src, dst):
                raise OSError(f"could not move {self / old_name} to {self / new_name}")
        elif replace:
            rename_enum = self._hadoop("fs.Options$Rename")
            options = self._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            get_file_context = self._hadoop("fs.FileContext").getFileContext
            get_file_context(self._fs.getUri(), self._configuration).rename(
                src, dst, options
            )
        else:
            raise FileExistsError(self / new_name)

    @contextmanager
    def workspace(self) -> Iterator[str]:
        """Yield a unique name for a hidden temporary subfolder, and delete the folder on exit."""
        name = f"_work-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._fs.delete(self._at(name), True)

    @contextmanager
    def _publishing(self, name: str, replace: bool) -> Iterator[JavaObject]:
        temp_name = f"_draft-{uuid.uuid4().hex}"
        try:
            with closing(self._fs.create(self._at(temp_name), False)) as stream:
                yield stream
            self.move(temp_name, name, replace)
        except Exception:
            self._fs.delete(self._at(temp_name), False)
            raise

    def _at(self, name: str) -> JavaObject:
        return self._path_class(self / name)

    def _hadoop(self, class_name: str) -> JavaObject:
        return getattr(self._gateway.jvm, f"org.apache.hadoop.{class_name}")
