"""Declared schemas of the survey tables and their readers.

Every table is read with an explicit schema, never inferred, so that a
delivery whose file drifts in type fails loudly instead of silently changing
the meaning of a column.  Parquet readers prune columns and push filters into
the scan, so callers should select and filter right after reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_TS, _B = T.TimestampNTZType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PERSON_WAVES = _schema(
    ("idpers", _L), ("idhous", _L), ("year", _I), ("age", _I), ("sex", _I),
    ("civsta", _I), ("edyear", _I), ("educat", _I), ("iptotni", _D), ("iwyni", _D),
    ("canton", _I), ("com2_", _I), ("p_p10", _I), ("p_c06", _I), ("p_c06a", _I),
    ("p_f04", _I), ("p_n04", _I), ("p_n14", _I), ("ownkid", _I), ("nbb_", _I),
    ("nbpers", _I), ("nbkid", _I), ("p_f54", _I), ("p_c44", _I), ("p_c47", _I),
    ("generation", _I), ("interview_mode", _S), ("interviewer_note", _S),
    ("delivery_id", _L), ("delivered_at", _TS),
)

HOUSEHOLDS = _schema(
    ("idhous", _L), ("year", _I), ("canton", _I), ("com2_", _I), ("nbpers", _I),
    ("h_h01", _I), ("ihtyni", _D),
)

CORRECTIONS = _schema(
    ("correction_id", _L), ("idpers", _L), ("year", _I), ("age", _I),
    ("variable", _S), ("new_value", _I), ("entered_at", _TS), ("reason", _S),
)

DELIVERIES = _schema(
    ("delivery_id", _L), ("year", _I), ("kind", _S), ("delivered_at", _TS),
    ("file_name", _S), ("row_count", _L),
)

WAVE_VARIABLES = _schema(
    ("template", _S), ("year", _I), ("column_name", _S), ("present", _B), ("label", _S),
)

CODE_LABELS = _schema(("variable", _S), ("code", _I), ("label", _S), ("level_order", _I))

# The variables of the original wave files under their panel names.
WAVE_FILE_PANEL = _schema(
    ("idpers", _L), ("idhous", _L), ("year", _I), ("age", _I), ("generation", _I), ("sex", _I), ("civsta", _I),
    ("educat", _I), ("edugr", _I), ("edyear", _I), ("p_e15", _I), ("iptotni", _D), ("iwyni", _D), ("canton", _I),
    ("com2_", _I), ("p_p10", _I), ("p_p11", _I), ("p_p19", _I), ("p_p46", _I), ("p_p47", _I), ("p_p67", _I),
    ("p_c06", _I), ("p_c06a", _I), ("p_f04", _I), ("p_n04", _I), ("p_n14", _I), ("p_n21", _I), ("p_n28", _I),
    ("p_n32", _I), ("h_f53", _I), ("p_f50", _I), ("ownkid", _I), ("nbb_", _I), ("nbkid", _I), ("nbpers", _I),
    ("p_f54", _I), ("p_c44", _I), ("p_c47", _I), ("p_c48", _I), ("p_c49", _I), ("p_c50", _I), ("p_c18", _I), ("h_h01", _I),
)
WAVE_FILE_YEARS = range(1999, 2009)

SCHEMAS: dict[str, T.StructType] = {
    "person_waves": PERSON_WAVES,
    "households": HOUSEHOLDS,
    "corrections": CORRECTIONS,
    "deliveries": DELIVERIES,
    "wave_variables": WAVE_VARIABLES,
    "code_labels": CODE_LABELS,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` below ``base_dir`` (one Parquet dataset per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one survey table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
