"""Storage for reading and replacing rows by group key without a full table scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, input_file_name, substring_index
from pyspark.sql.types import ArrayType, StringType, StructType

from linewise.session import checkpoint
from linewise.sinks.outputs import Outputs


def _file_name() -> Column:
    return substring_index(input_file_name(), "/", -2)


class GroupStore:
    """Parquet storage for complete groups, with an index from each group key to its data files."""

    def __init__(
        self,
        outputs: Outputs,
        name: str,
        schema: str | StructType,
        group_cols: Sequence[str],
    ) -> None:
        self._rows = outputs.table(f"{name}/rows", schema)
        self._group = list(group_cols)
        index_schema = StructType([self._rows.schema[column] for column in group_cols])
        index_schema.add("files", ArrayType(StringType()))
        self._index = outputs.keyed_table(f"{name}/index", index_schema, group_cols)

    def replace(self, df: DataFrame) -> None:
        """Write ``df``, replacing all existing rows of the groups it contains."""
        self._rows.append(df)
        written_df = self._rows.read_last().withColumn("file", _file_name())
        self._index.upsert(
            written_df.groupBy(*self._group).agg(collect_set("file").alias("files"))
        )

    def read(self, only: DataFrame) -> DataFrame:
        """Return the groups that match a row of ``only``, using the index to skip other files."""
        return self._fetch(self._index.read(only))

    def read_last_with(self, only: DataFrame) -> DataFrame:
        """Return the rows from the latest ``replace``, plus any other groups that match ``only``.

        The newly written rows are all current, so only the other groups need an index lookup.
        """
        written_df = self._rows.read_last()
        if len(self._rows.versions()) == 1:
            return written_df
        other_groups_df = self._index.read(only).join(
            written_df.hint("merge"), self._group, "anti"
        )
        return written_df.unionByName(self._fetch(other_groups_df))

    def _fetch(self, index_df: DataFrame) -> DataFrame:
        reader = self._rows.spark.read.schema(self._rows.schema)
        if not self._index.versions():
            return reader.parquet()
        group_files_df = checkpoint(
            index_df.select(*self._group, explode("files").alias("file"))
        )
        # Collects one name per file to read, comparable to the file listing of any scan.
        file_names = group_files_df.select("file").distinct().collect()
        df = reader.parquet(*[f"{self._rows.path}/{name}" for (name,) in file_names])
        current_df = df.withColumn("file", _file_name()).join(
            group_files_df, [*self._group, "file"], "semi"
        )
        return current_df.select(*df.columns) if file_names else df
