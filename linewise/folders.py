"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

from pyspark.sql import SparkSession


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or directory with this name."""
    has_hidden_prefix = name.startswith(".") or name.startswith("_") and "=" not in name
    return has_hidden_prefix or name.endswith("._COPYING_")


def first_bytes(spark: SparkSession, uri: str, count: int) -> bytes:
    """Read the first ``count`` bytes of a file, decompressing it as Spark's readers would."""
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path = hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    codec = hadoop.io.compress.CompressionCodecFactory(hadoop_conf).getCodec(path)
    stream = path.getFileSystem(hadoop_conf).open(path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        return bytes(stream.readNBytes(count))
    finally:
        stream.close()


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._store = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._store.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._store.exists(self._path)

    def create(self) -> None:
        """Create the directory and any missing parents, if it does not already exist."""
        self._store.mkdirs(self._path)

    def _relative_paths(self, statuses: object) -> list[str]:
        """Return sorted relative paths, fetched as one string to avoid per-entry Py4J calls."""
        apache = self._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        path_iterator = apache.commons.collections4.IteratorUtils.getIterator(paths)
        joined = apache.commons.lang3.StringUtils.join(path_iterator, "\0")
        prefix = f"{self.uri}/"
        return sorted(path.removeprefix(prefix) for path in joined.split("\0") if path)

    def names(self) -> list[str]:
        """List the names of non-hidden entries in sorted order."""
        if not self.exists():
            return []
        names = self._relative_paths(self._store.listStatus(self._path))
        return [name for name in names if not is_hidden(name)]

    def matching(self, pattern: str) -> list[str]:
        """List the relative paths that match a glob pattern, including hidden ones."""
        glob = self._jvm.org.apache.hadoop.fs.Path(self._path, pattern)
        return self._relative_paths(self._store.globStatus(glob))

    def empty_files(self) -> list[str]:
        """Recursively list the URIs of zero-byte files at or below this path."""
        # Avoid ``listFiles``: on a local file system it forks per file to read permissions.
        pending_paths, empty_uris = [self._path], []
        while pending_paths:
            for status in self._store.listStatus(pending_paths.pop()):
                if status.isDirectory():
                    pending_paths.append(status.getPath())
                elif status.getLen() == 0:
                    empty_uris.append(status.getPath().toString())
        return empty_uris

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._store.getContentSummary(self._path).getLength()

    def publish_as(self, target: "Folder") -> None:
        """Publish all files at once by renaming the directory. ``target`` must not exist."""
        if target.exists() or not self._store.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.uri} to {target.uri}")
