"""Readers for the input tables.

``Inputs`` gives every job one place to get its tables: each is read from
``{root}/{name}.parquet`` with its declared schema, and a feed that is
switched off comes back as an empty table with the same columns, so every
downstream plan keeps its shape and Catalyst prunes the dead branch.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from . import schemas

CLINICAL_FEEDS = ("lab_result", "observation", "medication")
CLAIMS_FEEDS = ("medical_claim", "pharmacy_claim")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with the table's declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(os.path.join(root, f"{name}.parquet"))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty table with the declared columns of ``name``."""
    return spark.createDataFrame([], schemas.TABLES[name])


def feed_or_empty(spark: SparkSession, root: str | None, name: str, enabled: bool) -> DataFrame:
    """The feed when it is enabled and a root is given, else an empty typed table."""
    if not enabled or root is None:
        return empty_table(spark, name)
    return read_table(spark, root, name)


@dataclass
class Inputs:
    """The tables of one run.

    ``clinical_enabled`` switches the lab, observation and clinical
    medication feeds; ``claims_enabled`` the medical and pharmacy claims.
    ``medication_root`` names a folder holding ``medication.parquet``; with
    none the clinical medication feed is empty. ``overrides`` maps table names
    to DataFrames used instead of the files (for example a filtered feed).
    """

    spark: SparkSession
    root: str
    clinical_enabled: bool = True
    claims_enabled: bool = True
    medication_root: str | None = None
    overrides: dict | None = None
    _cache: dict = field(default_factory=dict, repr=False)
    _derived: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.overrides and name in self.overrides:
                df = self.overrides[name]
            elif name == "medication":
                df = feed_or_empty(self.spark, self.medication_root, name, self.clinical_enabled)
            elif name in CLINICAL_FEEDS:
                df = feed_or_empty(self.spark, self.root, name, self.clinical_enabled)
            elif name in CLAIMS_FEEDS:
                df = feed_or_empty(self.spark, self.root, name, self.claims_enabled)
            else:
                df = read_table(self.spark, self.root, name)
            self._cache[name] = df
        return self._cache[name]

    def reference(self, name: str) -> DataFrame:
        """A reference table; Spark broadcasts it where its size allows."""
        return self.table(name)

    def derived(self, name: str, build) -> DataFrame:
        """A table built from reference tables only, shared by the jobs of these inputs.

        ``build`` receives this ``Inputs``, overrides included. The result is kept in memory and
        worked out again from its lineage if an executor is lost.
        """
        if name not in self._derived:
            self._derived[name] = build(self).persist()
        return self._derived[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.table(name)
        raise AttributeError(name)
