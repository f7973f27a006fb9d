"""The parenthood study: shared intermediate tables of every analysis.

``PanelStudy`` turns the raw deliveries below one data folder into

1. the *current panel*: one row per person and wave, the latest delivered
   answer winning (:func:`current_panel`);
2. the *corrected panel*: the current panel with the hand-entered
   corrections applied (:func:`corrected_panel`);
3. the *histories*: persons seen in at least three waves, with the filled
   child count, parenthood state, first-child flag and event time, plus the
   study's decoded variables (:meth:`PanelStudy.histories`).

Each stage is materialised once with a reliable checkpoint and shared by all
queries of the same session and folder, so an analysis never replays the
deduplication of the raw deliveries.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwave.functions.recode import (
    band_scale,
    classify,
    decode_labels,
    flag_membership,
    harmonize_item,
    median_split,
    sentinel_to_null,
)
from panelwave.operators.panel import apply_corrections, build_histories, latest_per_key
from panelwave.operators.quantiles import exact_median
from panelwave.plans import codebook as cb
from panelwave.session import materialize, small_splits
from panelwave.sources.tables import WAVE_FILE_PANEL, WAVE_FILE_YEARS, read_table, table_path
from panelwave.sources.waves import merge_wave_files

PANEL_KEY = ("idpers", "year")
DELIVERY_ORDER = ("delivered_at", "delivery_id")


def in_panel_years(df: DataFrame) -> F.Column:
    return F.col("year").between(cb.FIRST_WAVE, cb.LAST_WAVE)


def current_panel(person_waves: DataFrame) -> DataFrame:
    """One row per (idpers, year) of the study waves, the latest delivery winning.

    The latest ``delivered_at`` wins, ties by the highest ``delivery_id``;
    exact repeats collapse.  Values are copied unchanged.  Rows outside the
    study's waves are left out (see :func:`quarantined_rows`).
    """
    return latest_per_key(person_waves.filter(in_panel_years(person_waves)), PANEL_KEY, DELIVERY_ORDER)


def quarantined_rows(person_waves: DataFrame) -> DataFrame:
    """Delivered rows whose wave lies outside the study years (or is unknown)."""
    return person_waves.filter(~F.coalesce(in_panel_years(person_waves), F.lit(False)))


def corrected_panel(panel: DataFrame, corrections: DataFrame) -> DataFrame:
    """The current panel with hand-entered corrections applied (adds ``n_corrected``)."""
    return apply_corrections(panel, corrections, cb.CORRECTABLE)


def decode_demographics(df: DataFrame) -> DataFrame:
    """Add ``sex_fct``, ``marriage``, ``separation``, ``langregion`` and ``commune_type``."""
    canton_region = {code: region for region, codes in cb.LANGUAGE_REGIONS.items() for code in codes}
    return df.withColumns(
        {
            "sex_fct": decode_labels(F.col("sex"), cb.SEX_LABELS),
            "marriage": flag_membership(
                F.col("civsta"), cb.MARRIED_CODES, cb.CIVSTA_VALID_FROM, "married", "not_married"
            ),
            "separation": flag_membership(
                F.col("civsta"), cb.SEPARATED_CODES, cb.CIVSTA_VALID_FROM, "separated", "not_separated"
            ),
            "langregion": decode_labels(F.col("canton"), canton_region),
            "commune_type": F.col("com2_"),
        }
    )


def polideology(c: F.Column) -> F.Column:
    """Left-right position: above 5 right wing, 0 to below 5 left wing, 5 Neutral."""
    return classify([(c > 5, "right_wing"), ((c < 5) & (c >= 0), "left_wing"), (c == 5, "Neutral")])


def support_bands(df: DataFrame) -> DataFrame:
    """Band the partner support, relatives' support and housework satisfaction scales."""
    return df.withColumns(
        {
            "partner_support": band_scale(F.col("p_n04"), cb.PARTNER_SUPPORT_BANDS),
            "relatives_support": band_scale(F.col("p_n14"), cb.RELATIVES_SUPPORT_BANDS),
            "housework_satisfaction": band_scale(F.col("p_f04"), cb.HOUSEWORK_BANDS),
        }
    )


def sleep_problems(df: DataFrame) -> DataFrame:
    lo, hi = cb.SLEEP_OLD_ITEM_YEARS
    return df.withColumn(
        "sleep_problems", harmonize_item(F.col("year"), F.col("p_c06"), F.col("p_c06a"), lo, hi)
    )


def clean_outcomes(df: DataFrame) -> DataFrame:
    """Null the non-response codes of education years and both outcome scales."""
    return df.withColumns(
        {
            "edyear_clean": sentinel_to_null(F.col("edyear")),
            "hpyprtnr_depvar": sentinel_to_null(F.col("p_f54")),
            "lifesat_depvar": sentinel_to_null(F.col("p_c44")),
        }
    )


def with_income_level(df: DataFrame, income_median: float | None) -> DataFrame:
    """Add ``income_level``: above or below the pooled income median (null without one)."""
    return df.withColumn(
        "income_level",
        median_split(F.col("iptotni"), income_median) if income_median is not None else F.lit(None).cast("string"),
    )


def decode_study_variables(df: DataFrame) -> DataFrame:
    """The decoded analysis variables of the study on top of the history columns,
    except the income level, which waits for the pooled median (see
    :func:`with_income_level`)."""
    out = decode_demographics(df)
    out = out.withColumn("polideology", polideology(F.col("p_p10")))
    out = support_bands(out)
    out = sleep_problems(out)
    return clean_outcomes(out)


class PanelStudy:
    """Shared, materialised stages of the study for one data folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, object] = {}
        self._lock = threading.RLock()

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def _memo(self, key: str, build):
        with self._lock:
            if key not in self._cache:
                self._cache[key] = build()
            return self._cache[key]

    def current_panel(self) -> DataFrame:
        """The current panel, stored by year; rows of other years are put into :meth:`quarantine`."""

        def build():
            self.quarantine()
            with small_splits(self.spark):
                return materialize(current_panel(self.table("person_waves")), "current_panel", ("year",))

        return self._memo("current", build)

    def quarantine(self) -> DataFrame:
        """Delivered rows that belong to no wave of the study, stored for inspection."""
        return self._memo(
            "quarantine", lambda: materialize(quarantined_rows(self.table("person_waves")), "quarantined_rows")
        )

    def _corrections_applied(self) -> DataFrame:
        return corrected_panel(self.current_panel(), self.table("corrections"))

    def corrected_panel(self) -> DataFrame:
        return self._memo("corrected", lambda: materialize(self._corrections_applied(), "corrected_panel", ("year",)))

    def income_median(self) -> tuple[float | None, int]:
        """Exact pooled median of total income over the corrected panel, and its count.

        Corrections neither touch incomes nor drop rows, so the current panel has the same ones.
        """
        return self._memo("median", lambda: exact_median(self.current_panel(), "iptotni"))

    def base_histories(self, columns: Sequence[str] = ()) -> DataFrame:
        """Person histories with the decoded study variables but the income level, materialised.

        Corrections are applied on the way, so the corrected panel isn't stored for this.
        If only some ``columns`` are wanted, just these are shuffled and stored,
        unless all are stored already.
        """

        def build():
            hist = build_histories(self._corrections_applied(), "idpers", "year", cb.MIN_OBSERVATIONS)
            hist = decode_study_variables(hist)
            return materialize(hist.select(*columns) if columns else hist, "histories")

        if columns and "histories" not in self._cache:
            return self._memo(f"histories {' '.join(columns)}", build)
        return self._memo("histories", build)

    def histories(self, income: bool = True, columns: Sequence[str] = ()) -> DataFrame:
        """Person histories with the decoded study variables, or at least those named in ``columns``.

        ``income_level`` needs the exact pooled median, a few passes over the
        corrected panel; queries that do not use it pass ``income=False`` and
        never wait for it.
        """
        if columns and income:
            columns = [*dict.fromkeys([*(c for c in columns if c != "income_level"), "iptotni"])]
        base = self.base_histories(columns)
        if not income:
            return base
        m, _ = self.income_median()
        return with_income_level(base, m)

    def memo(self, key: str, build):
        """Cache any further shared stage of this study (for example a split)."""
        return self._memo(key, build)


def wave_file_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten original wave files as one panel."""
    waves = {year: spark.read.parquet(table_path(base_dir, f"wave_{year}")) for year in WAVE_FILE_YEARS}
    return merge_wave_files(waves, WAVE_FILE_PANEL)


class WaveFileStudy(PanelStudy):
    """The same study on the original wave files instead of the deliveries."""

    def current_panel(self) -> DataFrame:
        return self._memo("current", lambda: materialize(wave_file_panel(self.spark, self.base_dir), "wave-files", ("year",)))


_STUDIES: dict[tuple[str, str], PanelStudy] = {}
_STUDIES_LOCK = threading.Lock()


def study_for(spark: SparkSession, base_dir: str) -> PanelStudy:
    """The shared :class:`PanelStudy` of this session and folder."""
    key = (spark.sparkContext.applicationId, base_dir.rstrip("/"))
    with _STUDIES_LOCK:
        if key not in _STUDIES:
            _STUDIES[key] = PanelStudy(spark, base_dir)
        return _STUDIES[key]


def register_study(name: str, study: PanelStudy) -> None:
    """Let queries of this session find ``study`` under ``name`` in place of a folder."""
    with _STUDIES_LOCK:
        _STUDIES[(study.spark.sparkContext.applicationId, name)] = study


def reset_studies() -> None:
    """Forget all cached studies (for example after the input files changed)."""
    with _STUDIES_LOCK:
        _STUDIES.clear()
