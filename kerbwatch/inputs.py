"""Access to job input tables and the derived DataFrames that most jobs share."""

from collections.abc import Collection
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from kerbwatch.functions.clock import to_epoch_day
from kerbwatch.operators.kpi_lines import parse_kpis
from kerbwatch.operators.routes import route_catalog
from kerbwatch.operators.runs import trip_runs, whole_runs
from kerbwatch.operators.sightings import sightings, repartition_by_trip
from kerbwatch.operators.timetable import get_expected_stops, stop_counts
from kerbwatch.scale.sizing import lookup
from kerbwatch.session import checkpoint
from kerbwatch.settings import DEFAULT_RULE, DEFAULT_STUDY, GhostRule, Study
from kerbwatch.sources.folders import HadoopFolder
from kerbwatch.sources.parquet import read_table
from kerbwatch.sources.schemas import INPUT_TABLES
from kerbwatch.store.layouts import KPIS, STOP_COUNTS, get_read_layout
from kerbwatch.store.table import Layout, VersionedTable


class InputTables:
    """Reader for the input tables in the ``source`` directory.

    A versioned table written by an upstream job, in ``output`` or ``source``, takes precedence over
    the plain ``<name>.parquet``. This lets a detection sweep read the collector's output, and a
    report read the sweep's flags.
    """

    def __init__(
        self, spark: SparkSession, source: str, output: str | None = None
    ) -> None:
        self.spark = spark
        self.source = str(source)
        self._kept_in = [str(directory) for directory in (output, source) if directory]
        self._largest_counts: dict[int, DataFrame] = {}

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a table's declared columns. ``partitions`` only applies to versioned tables."""
        table = self._kept(get_read_layout(name))
        if table is None:
            return read_table(self.spark, self.source, name)
        return table.read(partitions).select(
            *StructType.fromDDL(INPUT_TABLES[name]).names
        )

    def has(self, name: str) -> bool:
        """Check whether input table ``name`` exists."""
        parquet_matches = HadoopFolder(self.spark, self.source).names(f"{name}.parquet")
        return bool(parquet_matches) or self._kept(Layout(name)) is not None

    def seed(self, table: VersionedTable) -> None:
        """Initialise ``table`` on first use from the input table of the same name, if any.

        A plain Parquet table is referenced rather than copied, so it must not be moved or modified.
        """
        name = table.layout.name
        if table.exists or not self.has(name):
            return
        if self._kept(table.layout) is None:
            table.adopt(
                HadoopFolder(self.spark, self.source).address_of(f"{name}.parquet")
            )
        else:
            table.overwrite(self.read(name))

    @cached_property
    def observations(self) -> DataFrame:
        """The stored trip observations."""
        return self.read("trip_observations")

    def observations_on(self, start_date: date, end_date: date) -> DataFrame:
        """Read observations in an inclusive service date range, pruning partitions if versioned."""
        partitions = range(to_epoch_day(start_date), to_epoch_day(end_date) + 1)
        observations_df = self.read("trip_observations", partitions)
        return observations_df.filter(col("service_date").between(start_date, end_date))

    @cached_property
    def flags(self) -> DataFrame:
        """The stored ghost bus flags."""
        return self.read("ghost_bus_candidates")

    @cached_property
    def routes(self) -> DataFrame:
        """The routes in scope, with their spines and operators."""
        return route_catalog(self.read("route_lists"), self.read("agencies"))

    @cached_property
    def catalog(self) -> DataFrame:
        """The :attr:`routes` as a lookup table for joins with large tables."""
        return lookup(self.routes)

    @property
    def stop_counts(self) -> DataFrame:
        """The latest loaded stop counts, falling back to counts computed from the timetable."""
        table = self._kept(STOP_COUNTS)
        return stop_counts(self.read("stop_times")) if table is None else table.read()

    def largest_stop_counts(self) -> DataFrame:
        """Return the maximum ``total_stops`` for each trip, cached per loaded timetable version."""
        table = self._kept(STOP_COUNTS)
        version = 0 if table is None else table.version
        if version not in self._largest_counts:
            max_stops_df = get_expected_stops(self.stop_counts).toDF(
                "trip_id", "total_stops"
            )
            self._largest_counts = {version: checkpoint(max_stops_df)}
        return self._largest_counts[version]

    @cached_property
    def kpis(self) -> DataFrame:
        """The loaded KPIs, falling back to KPIs parsed from the published ``kpi_lines``."""
        table = self._kept(KPIS)
        return parse_kpis(self.read("kpi_lines")) if table is None else table.read()

    def sightings(self, keep_zero: bool = False) -> DataFrame:
        """Return all sightings in the feed archive, including duplicate deliveries."""
        return sightings(
            repartition_by_trip(self.read("feed_entities")), self.catalog, keep_zero
        )

    def runs(
        self, study: Study = DEFAULT_STUDY, rule: GhostRule = DEFAULT_RULE
    ) -> DataFrame:
        """Return each trip run in the stored history with its status as of the end of the study."""
        return trip_runs(self.observations, self.stop_counts, study.as_of, rule)

    def whole_runs(
        self, study: Study = DEFAULT_STUDY, rule: GhostRule = DEFAULT_RULE
    ) -> DataFrame:
        """Like :meth:`runs`, but treat a run that spans midnight as a single run."""
        return whole_runs(self.observations, self.stop_counts, study.as_of, rule)

    def _kept(self, layout: Layout) -> VersionedTable | None:
        tables = (
            VersionedTable(self.spark, directory, layout) for directory in self._kept_in
        )
        return next((table for table in tables if table.exists), None)
