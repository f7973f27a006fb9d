"""Wave-specific questionnaires: template names, per-wave column names, stacking.

A questionnaire *template* names a variable once for all waves, with ``$$``
standing for the wave's two-digit year (``p$$c06`` is ``p04c06`` in 2004).
The panel uses wave-independent names: a trailing ``$$`` is dropped
(``age$$`` is ``age``) and an inner one becomes ``_`` (``p$$c06`` is
``p_c06``).  Stacking wave tables is a projection and a union: no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

YEAR_MARK = "$$"


def two_digit_year(year: Column) -> Column:
    return F.lpad(F.pmod(year, F.lit(100)).cast("string"), 2, "0")


def normalized_name(template: Column) -> Column:
    """Template without a trailing ``$$``; other templates unchanged."""
    return F.when(template.endswith(F.lit(YEAR_MARK)), F.expr("substring(template, 1, length(template) - 2)")).otherwise(
        template
    )


def normalize_names(wave_variables: DataFrame) -> DataFrame:
    """One row per template: its wave-independent name and the waves that asked it."""
    return wave_variables.groupBy("template").agg(
        F.count_distinct(F.when(F.col("present"), F.col("year"))).alias("n_waves")
    ).select("template", normalized_name(F.col("template")).alias("name"), "n_waves")


def resolve_wave_columns(wave_variables: DataFrame) -> DataFrame:
    """Per template and wave: the resolved column name, whether it matches the
    recorded one, whether the wave asked it, and the tidied label."""
    per_pair = wave_variables.groupBy("template", "year").agg(
        F.first("column_name").alias("column_name"), F.first("present").alias("present"), F.first("label").alias("label")
    )
    resolved = F.replace(F.col("template"), F.lit(YEAR_MARK), two_digit_year(F.col("year")))
    return per_pair.select(
        "template",
        "year",
        resolved.alias("resolved"),
        (resolved == F.col("column_name")).alias("matches"),
        F.col("present").alias("asked"),
        F.lower(F.regexp_replace(F.col("label"), r"^\s+|\s+$", "")).alias("label_clean"),
    )


def panel_name(template: str) -> str:
    """Wave-independent panel name of a template (``p$$c06`` -> ``p_c06``)."""
    if template.endswith(YEAR_MARK):
        return template[: -len(YEAR_MARK)]
    return template.replace(YEAR_MARK, "_")


def project_wave(wave: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Wave table with its wave-specific columns renamed to panel names.

    ``renames`` maps a wave column name to its panel name; other columns are
    left out.
    """
    return wave.select(*[F.col(src).alias(dst) for src, dst in renames.items() if src in wave.columns])


def stack_waves(waves: Mapping[int, DataFrame], renames: Mapping[int, Mapping[str, str]], columns: list[str]) -> DataFrame:
    """Stack wave tables under panel names; variables a wave lacks are null there.

    ``columns`` fixes the output columns and order; their types come from the
    first wave that has them.
    """
    projected = [project_wave(wave, renames[year]) for year, wave in sorted(waves.items())]
    out = projected[0]
    for nxt in projected[1:]:
        out = out.unionByName(nxt, allowMissingColumns=True)
    return out.select(*[F.col(c) if c in out.columns else F.lit(None).alias(c) for c in columns])


def panel_name_in_wave(column: str, year: int) -> str:
    """The panel name of a wave file's column: ``p04c06`` is ``p_c06`` and ``age04`` is ``age`` in 2004."""
    mark = f"{year % 100:02d}"
    if column[:1] in ("p", "h") and column[1:3] == mark:
        return f"{column[0]}_{column[3:]}"
    return column.removesuffix(mark)


def merge_wave_files(waves: Mapping[int, DataFrame], schema: T.StructType) -> DataFrame:
    """All rows of the wave files under the names and types of ``schema``; ``year`` is the wave.

    Which column holds a variable follows from each file's own schema, so the
    files may differ in names, types and order.  A variable that a file lacks
    is null there.  Each file is read on its own and nothing is shuffled.
    """
    merged = None
    for year, wave in sorted(waves.items()):
        found = {panel_name_in_wave(c, year): F.col(f"`{c}`") for c in wave.columns} | {"year": F.lit(year)}
        rows = wave.select(*[found.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])
        merged = rows if merged is None else merged.union(rows)
    return merged
