"""Suspecting jobs: open suspect lists, rollup and summary.

Feed switches: ``clinical_enabled=False`` reads labs, observations and
clinical medications as empty typed tables (claims-only runs), and
``claims_enabled=False`` does the same for the claims feeds.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import diagnoses as dx
from ..operators import suspecting as su
from ..sources import sinks
from ..sources.readers import Inputs
from .output import materialize

DEFAULT_AS_OF = "2025-12-31"


class Suspecting:
    """The suspecting mart over one set of inputs."""

    def __init__(self, inputs: Inputs, as_of_date: str = DEFAULT_AS_OF):
        self.inputs = inputs
        self.as_of_date = as_of_date

    @cached_property
    def code_lists(self) -> DataFrame:
        return self.inputs.reference("code_lists")

    @cached_property
    def catalog(self) -> DataFrame:
        return self.inputs.reference("hcc_catalog")

    @cached_property
    def conditions(self) -> DataFrame:
        return su.translated_conditions(self.inputs.conditions, self.code_lists)

    @cached_property
    def conditions_with_hcc(self) -> DataFrame:
        hmap = self.inputs.derived("hcc_map", lambda i: dx.hcc_map(i.reference("icd_hcc_map")))
        return su.conditions_with_hcc(self.conditions, hmap, self.catalog)

    @cached_property
    def coded(self) -> DataFrame:
        """``conditions_with_hcc`` for the jobs that read it twice; far smaller than the feed."""
        return self.conditions_with_hcc.persist()

    @cached_property
    def history(self) -> DataFrame:
        return su.hcc_coding_history(self.coded, self.as_of_date).persist()

    @cached_property
    def prior(self) -> DataFrame:
        return su.prior_coding_suspects(self.coded, self.history)

    @cached_property
    def comorbidity(self) -> DataFrame:
        return su.comorbidity_suspects(self.conditions, self.code_lists, self.catalog,
                                       self.history)

    @cached_property
    def egfr(self) -> DataFrame:
        return su.clean_egfr_results(self.inputs.lab_result, self.code_lists)

    @cached_property
    def ckd(self) -> DataFrame:
        return su.ckd_lab_suspects(self.egfr, self.catalog, self.history)

    @cached_property
    def obesity(self) -> DataFrame:
        return su.obesity_suspects(self.inputs.observation, self.conditions, self.code_lists,
                                   self.catalog, self.history)

    @cached_property
    def depression(self) -> DataFrame:
        return su.depression_screen_suspects(self.inputs.observation, self.code_lists,
                                             self.catalog, self.history)

    @cached_property
    def medications(self) -> DataFrame:
        return su.all_medications(self.inputs.pharmacy_claim, self.inputs.medication)

    @cached_property
    def medication(self) -> DataFrame:
        return su.medication_suspects(self.medications, self.code_lists, self.catalog,
                                      self.history, self.as_of_date)

    @cached_property
    def list_all(self) -> DataFrame:
        return su.suspect_list_all([self.prior, self.comorbidity, self.ckd, self.obesity,
                                    self.depression, self.medication])

    @cached_property
    def open_list(self) -> DataFrame:
        return su.suspect_list(self.list_all)

    @cached_property
    def rollup(self) -> DataFrame:
        return su.suspect_rollup(self.open_list)

    @cached_property
    def summary(self) -> DataFrame:
        return su.suspect_summary(self.open_list, self.inputs.patient, self.as_of_date)


def suspecting(spark: SparkSession, root: str, as_of_date: str = DEFAULT_AS_OF,
               **kw) -> Suspecting:
    return Suspecting(Inputs(spark, root, **kw), as_of_date)


# -- published jobs -------------------------------------------------------------

def staged_lab_results(spark: SparkSession, root: str) -> DataFrame:
    """Lab rows staged for suspecting, one code per row."""
    return su.staged_lab_results(Inputs(spark, root).lab_result)


def staged_observations(spark: SparkSession, root: str) -> DataFrame:
    """Observations staged for suspecting."""
    return su.staged_observations(Inputs(spark, root).observation)


def staged_claim_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Diagnoses staged for risk scoring."""
    return su.staged_claim_conditions(Inputs(spark, root).conditions)


def suspect_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Diagnoses staged for suspecting, SNOMED translated."""
    return suspecting(spark, root).conditions.distinct()


def conditions_with_hcc(spark: SparkSession, root: str) -> DataFrame:
    """Every ICD-10-CM diagnosis mapped to HCCs by its recorded year."""
    return suspecting(spark, root).conditions_with_hcc


def hcc_coding_history(spark: SparkSession, root: str,
                       as_of_date: str = DEFAULT_AS_OF) -> DataFrame:
    """Coding history per member and HCC."""
    return suspecting(spark, root, as_of_date).history


def comorbidity_suspects(spark: SparkSession, root: str,
                         as_of_date: str = DEFAULT_AS_OF) -> DataFrame:
    return suspecting(spark, root, as_of_date).comorbidity


def clean_egfr_results(spark: SparkSession, root: str) -> DataFrame:
    return suspecting(spark, root).egfr


def egfr_result_quarantine(spark: SparkSession, root: str) -> DataFrame:
    s = suspecting(spark, root)
    return su.egfr_result_quarantine(s.inputs.lab_result, s.code_lists)


def ckd_lab_suspects(spark: SparkSession, root: str, as_of_date: str = DEFAULT_AS_OF) -> DataFrame:
    return suspecting(spark, root, as_of_date).ckd


def obesity_suspects(spark: SparkSession, root: str, as_of_date: str = DEFAULT_AS_OF) -> DataFrame:
    return suspecting(spark, root, as_of_date).obesity


def depression_screen_suspects(spark: SparkSession, root: str,
                               as_of_date: str = DEFAULT_AS_OF) -> DataFrame:
    return suspecting(spark, root, as_of_date).depression


def all_medications(spark: SparkSession, root: str) -> DataFrame:
    """Drugs dispensed by pharmacy claims and by the clinical medication records among the tables."""
    return suspecting(spark, root, medication_root=root).medications


def medication_suspects(spark: SparkSession, root: str,
                        as_of_date: str = DEFAULT_AS_OF) -> DataFrame:
    return suspecting(spark, root, as_of_date).medication


def suspect_list_all(spark: SparkSession, root: str, as_of_date: str = DEFAULT_AS_OF,
                     out: str | None = None) -> DataFrame:
    """All suspect evidence rows, billed or not, from the written table."""
    return materialize(suspecting(spark, root, as_of_date).list_all, "suspect_list_all", out)


def suspect_list(spark: SparkSession, root: str, as_of_date: str = DEFAULT_AS_OF,
                 out: str | None = None) -> DataFrame:
    """Open suspects, not billed this year, from the written table."""
    return materialize(suspecting(spark, root, as_of_date).open_list, "suspect_list", out)


def suspect_rollup(spark: SparkSession, root: str, as_of_date: str = DEFAULT_AS_OF,
                   out: str | None = None) -> DataFrame:
    """The latest evidence per member and category, from the written table."""
    return materialize(suspecting(spark, root, as_of_date).rollup, "suspect_rollup", out)


def suspect_summary(spark: SparkSession, root: str, as_of_date: str = DEFAULT_AS_OF,
                    out: str | None = None) -> DataFrame:
    """Members with open suspects, from the written table."""
    return materialize(suspecting(spark, root, as_of_date).summary, "suspect_summary", out)


def suspecting_mart_refresh(spark: SparkSession, root: str, as_of_date: str = DEFAULT_AS_OF,
                            out: str | None = None, clinical_enabled: bool = True,
                            claims_enabled: bool = True) -> DataFrame:
    """Rebuild the four suspecting tables under one run stamp; returns their row counts.

    Each table is computed from the written one before it. Either kind of
    feed can be switched off for a claims-only or clinical-only run.
    """
    s = suspecting(spark, root, as_of_date, clinical_enabled=clinical_enabled,
                   claims_enabled=claims_enabled)
    run_id = sinks.new_run_id()
    run_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamp = (out, run_id, run_at)
    everything = materialize(s.list_all, "suspect_list_all", *stamp)
    still_open = materialize(su.suspect_list(everything), "suspect_list", *stamp)
    rollup = materialize(su.suspect_rollup(still_open), "suspect_rollup", *stamp)
    summary = materialize(su.suspect_summary(still_open, s.inputs.patient, as_of_date),
                          "suspect_summary", *stamp)
    tables = {"suspect_list_all": everything, "suspect_list": still_open,
              "suspect_rollup": rollup, "suspect_summary": summary}
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), F.lit(run_id).alias("run_id"), "row_count")
        for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def suspect_list_claims_only(spark: SparkSession, root: str,
                             as_of_date: str = DEFAULT_AS_OF) -> DataFrame:
    """The full suspect list with the clinical feeds switched off."""
    return suspecting(spark, root, as_of_date, clinical_enabled=False).list_all


def suspect_counts_by_reason(spark: SparkSession, root: str,
                             as_of_date: str = DEFAULT_AS_OF) -> DataFrame:
    return su.suspect_counts_by_reason(suspecting(spark, root, as_of_date).open_list)
