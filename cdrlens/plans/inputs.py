"""Lazy access to every intermediate table derived from one data folder.

Each property builds a DataFrame plan on first use and reuses it after, so a
query that needs, say, the offer summary and the trends shares one plan for
the clean records below them. Nothing is computed until an action runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlens.config import Params
from cdrlens import config as C
from cdrlens.operators import causes, cleaning, evaluation, forecasting, kpis, series, subscribers
from cdrlens.plans.workspace import new_run_dir, prepare_session, pseudonym_key, shared_dir
from cdrlens.sources.cdr import split_cdr_lines
from cdrlens.sources.tables import TableSet


class Derived:
    """Intermediate tables of the offer and forecast jobs over one folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str | None = None,
        params: Params = Params(),
        reuse_clean: bool = False,
    ):
        """``reuse_clean`` checkpoints the clean records for queries that read them
        along several branches (for example the slot series, the subscriber impact
        and the slot causes of an alert), so the raw lines are deduplicated once."""
        self.spark = prepare_session(spark)
        self.tables = TableSet(spark, root)
        self.key = pseudonym_key(spark) if key is None else key
        self.params = params
        self.reuse_clean = reuse_clean

    def table(self, name: str) -> DataFrame:
        return self.tables.table(name)

    @cached_property
    def fields(self) -> DataFrame:
        return split_cdr_lines(self.table("cdr_lines"))

    @cached_property
    def clean(self) -> DataFrame:
        clean = cleaning.clean_records(
            self.fields, self.table("offer_catalogue"), self.table("error_codes"), self.key
        )
        if self.reuse_clean:
            shared_dir(self.spark)
            # The session text is most of a record's size, and no query that reuses the records reads it.
            clean = clean.drop("parameters").checkpoint()
        return clean

    @cached_property
    def daily(self) -> DataFrame:
        return kpis.daily_kpis(self.clean)

    @cached_property
    def offer_daily(self) -> DataFrame:
        return kpis.offer_daily(self.clean)

    @cached_property
    def summary(self) -> DataFrame:
        return kpis.offer_summary(self.offer_daily, self.params)

    @cached_property
    def incident_days(self) -> DataFrame:
        return kpis.incident_days(self.table("incidents"))

    @cached_property
    def trends(self) -> DataFrame:
        return kpis.offer_trends(self.offer_daily, self.incident_days, self.params)

    @cached_property
    def index(self) -> DataFrame:
        return kpis.offer_index(self.summary, self.trends)

    @cached_property
    def slot_series(self) -> DataFrame:
        """The activity series, checkpointed: one small row per slot, and models read it several
        times, so the raw lines are deduplicated once."""
        shared_dir(self.spark)
        return series.slot_series(self.clean).checkpoint()

    @cached_property
    def features(self) -> DataFrame:
        return series.lag_features(self.slot_series)

    @cached_property
    def split(self) -> DataFrame:
        """Feature rows with their period, checkpointed: one small row per slot that
        every model, metric and alert reuses, so its lineage back to the raw lines
        is cut once in the shared checkpoint folder."""
        shared_dir(self.spark)
        return series.split_periods(self.features, self.table("incidents"), self.params).checkpoint()

    @cached_property
    def matrix(self) -> DataFrame:
        return series.feature_matrix(self.split)

    @cached_property
    def impact(self) -> DataFrame:
        return subscribers.slot_impact(self.clean, self.params)

    @cached_property
    def blocked(self) -> DataFrame:
        return subscribers.blocked_subscribers(self.clean, self.params)

    @cached_property
    def slot_causes(self) -> DataFrame:
        return causes.slot_dominant_cause(self.clean)

    def standin(self, period: str | None) -> DataFrame:
        """Trailing-mean forecasts of ``period`` with their revenue deviation."""
        return evaluation.forecast_deviation(evaluation.standin_forecasts(self.split, period))

    def ranges(self, period: str) -> DataFrame:
        return series.out_of_range(self.matrix, period)

    @cached_property
    def forests(self) -> dict:
        return forecasting.fit_forests(self.matrix, self.params)

    def forest_forecasts(self, period: str | None) -> DataFrame:
        return evaluation.forecast_deviation(forecasting.forecast_with(self.forests, self.matrix, period))

    def model_dir(self, name: str) -> str:
        return new_run_dir(self.spark, name)

    @cached_property
    def by_class(self) -> DataFrame:
        """The activity series of every service class, checkpointed like the whole one."""
        shared_dir(self.spark)
        return series.slot_series(self.clean, keys=("service_class",)).checkpoint()

    @cached_property
    def target_slot_forecasts(self) -> DataFrame:
        """Forest forecasts of both evaluation periods with the slot that each one describes."""
        rows = self.matrix.filter(F.col("period") != C.CALIBRATION)
        forecasts = forecasting.forecast_with(self.forests, rows, None)
        return forecasts.join(series.next_slots(self.slot_series), "slot").select(
            "target_slot", "slot", "period", *forecasting.FORECAST_COLUMNS
        )
