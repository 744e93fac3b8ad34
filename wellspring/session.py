"""Where jobs keep their intermediate and written tables.

Every table a job writes lives under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never on a machine-local disk, so that lost
executors and restarted drivers still find it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def workspace(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/wellspring/{label}-{uuid.uuid4().hex[:12]}"


#: Session setting that names the shared folder of a project table that lasts between jobs.
PROJECTS_SETTING = "spark.wellspring.projects"


def lasting_projects(spark: SparkSession) -> str | None:
    """The folder of the lasting project table, or None where the session names none."""
    return spark.conf.get(PROJECTS_SETTING, None)


def project_folder(spark: SparkSession, label: str) -> str:
    """Where a job keeps the project table: the lasting folder, else a fresh one for this run."""
    return lasting_projects(spark) or workspace(spark, label)


#: Session setting that names the shared folder of the survey's database.
DATABASE_SETTING = "spark.wellspring.database"


def database_folder(spark: SparkSession) -> str | None:
    """The folder of the lasting database, or None where the session names none."""
    return spark.conf.get(DATABASE_SETTING, None)
