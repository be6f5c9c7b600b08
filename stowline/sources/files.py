"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from urllib.parse import unquote

from py4j.java_gateway import JavaClass
from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory, identified by the same kind of path that `spark.read` accepts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the normalized, fully qualified URI, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        # Fetch all paths as one string, since a Py4J call per path takes minutes in a large directory.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        lines = (
            self._java("scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
            .splitlines()
        )
        return sorted(line.rpartition("/")[2] for line in lines)

    def make_folder(self) -> None:
        """Create this directory and its parents if they don't exist."""
        self._files.mkdirs(self._path)

    def create(self, text: str = "") -> None:
        """Create a small text file. Fails if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to `target`."""
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete this directory recursively. Only use it on directories that the caller wrote."""
        self._files.delete(self._path, True)

    def _java(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, name)


def get_source_fingerprint(df: DataFrame) -> tuple | None:
    """Return a fingerprint of the logical plan and input files of `df`, or None unless it reads only files."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in (leaves.apply(index) for index in range(leaves.size())):
        if (
            leaf.nodeName() != "LogicalRelation"
            or leaf.relation().getClass().getSimpleName() != "HadoopFsRelation"
        ):
            return None
    if not (paths := [unquote(uri) for uri in df.inputFiles()]):
        return None
    files_df = df.sparkSession.read.format("binaryFile").load(paths)
    return (
        df.semanticHash(),
        *files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first(),
    )
