"""Table access: declared-schema reads, snapshots and Parquet writes."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from wellspring import schemas
from wellspring.session import lasting_projects
from wellspring.sources.kept_table import read_current


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one survey table with its declared schema (no inference).

    Column pruning and filter pushdown reach the Parquet scan because the
    read is a plain ``spark.read.parquet`` that later plans only narrow.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


@dataclass
class Survey:
    """The survey tables of one folder, read lazily on first use."""

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict, repr=False)
    _derived: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def memo(self, name: str, compute):
        """A value derived from these tables, computed once per Survey (such as hot keys)."""
        if name not in self._derived:
            self._derived[name] = compute()
        return self._derived[name]

    def with_visits(self, visits: DataFrame) -> "Survey":
        """The same survey with another visit table (such as one micro-batch of visits).

        Tables are shared; values derived from the old visits are not.
        """
        return self.with_table("survey_visits", visits)

    def with_table(self, name: str, rows: DataFrame) -> "Survey":
        """The same survey with `rows` in place of one table."""
        other = Survey(self.spark, self.data_dir)
        other._cache.update(self._cache)
        other._cache[name] = rows
        return other

    @property
    def locations(self) -> DataFrame:
        return self.table("survey_locations")

    @property
    def sources(self) -> DataFrame:
        return self.table("water_sources")

    @property
    def visits(self) -> DataFrame:
        return self.table("survey_visits")

    @property
    def pollution(self) -> DataFrame:
        return self.table("well_pollution")

    @property
    def well_sites(self) -> DataFrame:
        """Where and how wells were dug; only the contamination model needs this table."""
        return self.memo("well_sites", lambda: self.spark.read.schema(schemas.WELL_SITES).parquet(table_path(self.data_dir, "well_sites")))

    @property
    def prices(self) -> DataFrame:
        return self.table("infrastructure_cost")

    @property
    def projects(self) -> DataFrame:
        """The lasting project table where the session names one, else the stored projects."""
        def newest() -> DataFrame:
            root = lasting_projects(self.spark)
            stored = self.stored_projects
            return read_current(self.spark, f"{root}/projects", stored, "project_id").select(stored.columns) if root else stored

        return self.memo("projects", newest)

    @property
    def stored_projects(self) -> DataFrame:
        """The projects that a lasting table starts from."""
        return self.table("backlog_projects")

    @property
    def reports(self) -> DataFrame:
        return self.table("progress_reports")

    @property
    def changes(self) -> DataFrame:
        return self.table("source_changes")


def snapshot(df: DataFrame) -> DataFrame:
    """Compute a result once and keep it, cut from its inputs.

    A reliable checkpoint in the session's shared checkpoint folder: later
    changes to the inputs do not show through, and the saved copy survives
    the loss of the executors that computed it.
    """
    return df.checkpoint(eager=True)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a table as Parquet and return it read back from its files."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
