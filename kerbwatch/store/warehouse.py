"""Access to the tables and checkpoints in the jobs' output directory."""

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.session import generate_output_path
from kerbwatch.sources.folders import HadoopFolder
from kerbwatch.store import layouts
from kerbwatch.store.janitor import StalePathCleaner
from kerbwatch.store.table import Layout, VersionedTable

log = logging.getLogger(__name__)

_MAX_RETRIES = 3


class LiveHistoryOverwriteError(RuntimeError):
    """Raised when a rebuild would overwrite data that was not written by a rebuild."""


class Warehouse:
    """A directory of tables. Defaults to a new path under the session's shared directory.

    If ``tidy_after`` is set, files written through this instance's tables are deleted once they
    have been unreferenced for that long. Otherwise nothing is deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        tidy_after: timedelta | None = None,
    ) -> None:
        self.spark = spark
        self.folder = str(path) if path else generate_output_path(spark)
        self._janitor = None if tidy_after is None else StalePathCleaner(tidy_after)

    def table(self, layout: Layout) -> VersionedTable:
        """Open a table at its latest version."""
        return VersionedTable(self.spark, self.folder, layout, self._janitor)

    def rebuilder(
        self, layout: Layout, replace_history: bool
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a function that overwrites the table with a DataFrame and reads it back.

        Unless ``replace_history`` is set, raises :class:`LiveHistoryOverwriteError` if the table
        already exists and was not last written by a rebuild.
        """
        table = self.table(layout)
        if table.exists:
            has_live_history = table.marks.get("rebuilt_as") != table.version
        else:
            has_live_history = bool(
                HadoopFolder(self.spark, self.folder).names(f"{layout.name}.parquet")
            )
        if has_live_history and not replace_history:
            raise LiveHistoryOverwriteError(
                f"{self.folder} holds history in {layout.name}:"
                " choose another output folder, or set replace_history"
            )

        def rebuild(df: DataFrame) -> DataFrame:
            table.overwrite(df, rebuilt_as=table.version + 1)
            return table.read()

        return rebuild

    def change(
        self, layout: Layout, update_fn: Callable[..., None], *args: object
    ) -> None:
        """Call ``update_fn(table, *args)``, retrying on commit conflicts."""
        for _ in range(_MAX_RETRIES):
            try:
                return update_fn(self.table(layout), *args)
            except FileExistsError:
                log.info("%s was changed by another job; trying again", layout.name)
        return update_fn(self.table(layout), *args)

    def names(self) -> list[str]:
        """List the tables written to this warehouse."""
        folder = HadoopFolder(self.spark, self.folder)
        return [name for name in folder.names("*") if folder.names(f"{name}/versions")]

    def read(self, name: str) -> DataFrame:
        """Read the table ``name``."""
        table = self.table(layouts.get_read_layout(name))
        if not table.exists:
            raise FileNotFoundError(f"{self.folder} holds no table {name}")
        return table.read()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the report table ``name`` with ``df`` and return the written rows."""
        schema = ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes)
        table = self.table(Layout(name, schema))
        table.overwrite(df)
        log.info("published version %d of %s/%s", table.version, self.folder, name)
        return table.read()

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.folder}/progress/{stream_name}"
