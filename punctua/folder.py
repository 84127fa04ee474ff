"""File operations on any Spark-supported storage, using the Hadoop FileSystem API."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


class Folder:
    """A directory whose entries are addressed by relative path.

    ``is_mounted`` is true for the ``file`` scheme: a local disk or a mounted network share.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = str(location).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._io = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils")
        self._gateway = spark.sparkContext._gateway
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path_class(self.location).getFileSystem(hadoop_conf)
        self.is_mounted = self._files.getUri().getScheme() == "file"

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, including the scheme."""
        return (
            self._files.makeQualified(self._path_class(self.location))
            .toUri()
            .toASCIIString()
        )

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.location}/{name}"

    def _entry(self, name: str):
        return self._path_class(self.path(name))

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._entry(name))

    def is_file(self, name: str) -> bool:
        """Return whether an existing entry is a file rather than a directory."""
        return self._files.getFileStatus(self._entry(name)).isFile()

    def size(self, name: str) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._entry(name)).getLen()

    def children(self, name: str) -> list[str]:
        """List a directory's entry names in sorted order, skipping those Spark treats as hidden."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._entry(name))
        )
        return sorted(child for child in names if not child.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._files.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write(self, name: str, text: str, append_files: Iterable[str] = ()) -> None:
        """Create a new file containing ``text`` followed by the contents of ``append_files``."""
        # Skip the local checksum sidecar, which cannot be renamed atomically with the data file.
        fs = self._files.getRawFileSystem() if self.is_mounted else self._files
        with closing(fs.create(self._entry(name), False)) as output_stream:
            output_stream.write(text.encode())
            for source_name in append_files:
                with closing(fs.open(self._entry(source_name))) as input_stream:
                    self._io.copyBytes(
                        input_stream, output_stream, _COPY_BUFFER_BYTES, False
                    )

    def rename(self, name: str, new_name: str, replace: bool = False) -> None:
        """Rename an entry. The target must not exist unless overwriting a file with ``replace``."""
        if not replace and self.exists(new_name):
            raise FileExistsError(self.path(new_name))
        source = self._entry(name)
        target = self._entry(new_name)
        self._files.mkdirs(target.getParent())
        move = self._rename_over if replace else self._files.rename
        if not move(source, target):
            raise OSError(
                f"could not rename {self.path(name)} to {self.path(new_name)}"
            )

    def _rename_over(self, source, target) -> bool:
        """Overwrite a file in a single rename, which Hadoop's standard rename does not allow."""
        if self.is_mounted:
            raw_fs = self._files.getRawFileSystem()
            crc_path = self._files.getChecksumFile(target)
            if raw_fs.exists(crc_path):
                raw_fs.rename(crc_path, crc_path.suffix(".outdated"))
            return raw_fs.rename(source, target)
        hadoop = self._gateway.jvm.org.apache.hadoop.fs
        options = self._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(source, target, options)
        return True

    @contextmanager
    def drafts(self) -> Iterator[str]:
        """Create a hidden staging directory, yield its name and delete it on exit.

        Staging directories are the only paths that the library ever deletes.
        """
        name = f"_drafts-{uuid4().hex}"
        self._files.mkdirs(self._entry(name))
        try:
            yield name
        finally:
            self._files.delete(self._entry(name), True)
