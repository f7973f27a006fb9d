"""Reference SQL (DuckDB dialect) stating what the queries return.

Each constant is one self-contained statement over the survey tables,
registered as views under their own names.  The statements restate the
definitions plainly (window functions, ``GROUP BY``, ``quantile_cont``) and
serve as an independent check of the Spark jobs on small tables.  Queries
whose answer is approximate or numerical (curves, models, sketches) have no
entry; they are checked against brute-force NumPy versions instead.
"""

from __future__ import annotations

from panelwave.plans import codebook as cb
from panelwave.sources.tables import PERSON_WAVES, WAVE_FILE_PANEL, WAVE_FILE_YEARS

_PANEL_COLS = PERSON_WAVES.fieldNames()
_TIEBREAK = ", ".join(
    f"{c} DESC NULLS LAST" for c in _PANEL_COLS if c not in ("idpers", "year", "delivered_at", "delivery_id")
)
_CORRECTABLE = list(cb.CORRECTABLE)


def _canton_region_case(col: str) -> str:
    arms = " ".join(
        f"WHEN {col} IN ({', '.join(str(c) for c in codes)}) THEN '{region}'"
        for region, codes in cb.LANGUAGE_REGIONS.items()
    )
    return f"CASE {arms} END"


def _band_case(col: str, bands) -> str:
    arms = " ".join(f"WHEN {col} IN ({', '.join(str(v) for v in vals)}) THEN '{label}'" for label, vals in bands)
    return f"CASE WHEN {col} < 0 THEN NULL {arms} ELSE CAST({col} AS VARCHAR) END"


# The current panel: latest delivered row per person and wave of 1999-2022.
CURRENT_PANEL_CTE = f"""
current_panel AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY idpers, year ORDER BY delivered_at DESC, delivery_id DESC, {_TIEBREAK}) AS _rn
    FROM person_waves WHERE year BETWEEN {cb.FIRST_WAVE} AND {cb.LAST_WAVE})
  WHERE _rn = 1)"""

# The corrected panel: latest hand-entered correction per cell applied.
CORRECTED_PANEL_CTE = CURRENT_PANEL_CTE + f""",
_hits AS (
  SELECT p.idpers, p.year, c.variable, c.new_value,
         row_number() OVER (PARTITION BY p.idpers, p.year, c.variable
                            ORDER BY c.entered_at DESC, c.correction_id DESC) AS _rn
  FROM current_panel p JOIN corrections c
    ON p.idpers = c.idpers AND (c.year IS NULL OR c.year = p.year) AND (c.age IS NULL OR c.age = p.age)
  WHERE c.variable IN ({', '.join(repr(v) for v in _CORRECTABLE)})),
_fix AS (
  SELECT idpers, year,
         {', '.join(f"max(CASE WHEN variable = '{v}' THEN new_value END) AS _new_{v}" for v in _CORRECTABLE)},
         count(*) AS _n
  FROM _hits WHERE _rn = 1 GROUP BY idpers, year),
corrected_panel AS (
  SELECT p.* REPLACE ({', '.join(f"CAST(coalesce(f._new_{v}, p.{v}) AS INTEGER) AS {v}" for v in _CORRECTABLE)}),
         CAST(coalesce(f._n, 0) AS INTEGER) AS n_corrected
  FROM current_panel p LEFT JOIN _fix f ON p.idpers = f.idpers AND p.year = f.year)"""

_PAST = "PARTITION BY idpers ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FUTURE = "PARTITION BY idpers ORDER BY year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"

# The person histories with every decoded study variable.
HISTORIES_CTE = CORRECTED_PANEL_CTE + f""",
_kept AS (SELECT *, count(*) OVER (PARTITION BY idpers) AS n_rows FROM corrected_panel),
_filled AS (
  SELECT *, CAST(last_value(CASE WHEN ownkid >= 0 THEN ownkid END IGNORE NULLS) OVER ({_PAST}) AS INTEGER) AS ownkid_new
  FROM _kept WHERE n_rows >= {cb.MIN_OBSERVATIONS}),
_run AS (
  SELECT *, CAST(sum(ownkid_new) OVER ({_PAST}) AS BIGINT) AS running_sum FROM _filled WHERE ownkid_new IS NOT NULL),
_flag AS (
  SELECT *,
    CASE WHEN running_sum = 1 AND nbb_ = 1 THEN 1 WHEN running_sum = 1 AND nbb_ IS NULL THEN NULL ELSE 0 END AS first_child,
    CASE WHEN running_sum >= 1 THEN 'has_children' ELSE 'no_children' END AS parenthood
  FROM _run),
_event AS (
  SELECT *,
    CAST(coalesce(first_value(CASE WHEN first_child = 1 THEN year END IGNORE NULLS) OVER ({_FUTURE}),
                  last_value(CASE WHEN first_child = 1 THEN year END IGNORE NULLS) OVER ({_PAST})) AS INTEGER) AS event_year,
    CAST(row_number() OVER (PARTITION BY idpers ORDER BY year) AS INTEGER) AS obs_index
  FROM _flag),
_median AS (SELECT median(iptotni) AS m FROM corrected_panel),
histories AS (
  SELECT e.*,
    CAST(year - event_year AS INTEGER) AS years_since_first_child,
    CASE sex WHEN 1 THEN 'man' WHEN 2 THEN 'woman' WHEN 3 THEN 'other' END AS sex_fct,
    CASE WHEN civsta = 2 THEN 'married' WHEN civsta >= 1 THEN 'not_married' END AS marriage,
    CASE WHEN civsta IN (3, 4, 7) THEN 'separated' WHEN civsta >= 1 THEN 'not_separated' END AS separation,
    {_canton_region_case('canton')} AS langregion,
    com2_ AS commune_type,
    CASE WHEN p_p10 > 5 THEN 'right_wing' WHEN p_p10 >= 0 AND p_p10 < 5 THEN 'left_wing'
         WHEN p_p10 = 5 THEN 'Neutral' END AS polideology,
    CASE WHEN iptotni > (SELECT m FROM _median) THEN 'above'
         WHEN iptotni <= (SELECT m FROM _median) THEN 'below' END AS income_level,
    {_band_case('p_n04', cb.PARTNER_SUPPORT_BANDS)} AS partner_support,
    {_band_case('p_n14', cb.RELATIVES_SUPPORT_BANDS)} AS relatives_support,
    {_band_case('p_f04', cb.HOUSEWORK_BANDS)} AS housework_satisfaction,
    CASE WHEN year BETWEEN {cb.SLEEP_OLD_ITEM_YEARS[0]} AND {cb.SLEEP_OLD_ITEM_YEARS[1]} AND p_c06 = 1 THEN 'yes'
         WHEN year BETWEEN {cb.SLEEP_OLD_ITEM_YEARS[0]} AND {cb.SLEEP_OLD_ITEM_YEARS[1]} AND p_c06 = 2 THEN 'no'
         WHEN year BETWEEN {cb.SLEEP_OLD_ITEM_YEARS[0]} AND {cb.SLEEP_OLD_ITEM_YEARS[1]}
              AND (p_c06 IS NULL OR p_c06 < 1) THEN NULL
         WHEN p_c06a > 1 THEN 'yes' WHEN p_c06a = 1 THEN 'no' END AS sleep_problems,
    CASE WHEN edyear >= 0 THEN edyear END AS edyear_clean,
    CASE WHEN p_f54 >= 0 THEN p_f54 END AS hpyprtnr_depvar,
    CASE WHEN p_c44 >= 0 THEN p_c44 END AS lifesat_depvar
  FROM _event e)"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes.strip()}\n{body.strip()}\n"


def _profile(keys: str, outcome: str, mean: str, count: str | None, where: str = "TRUE", having: str = "TRUE") -> str:
    cnt = f", CAST(count({outcome}) AS BIGINT) AS {count}" if count else ""
    return _with(
        HISTORIES_CTE,
        f"""SELECT {keys}, CAST(count(*) AS BIGINT) AS n, avg({outcome}) AS {mean}{cnt}
        FROM histories WHERE {where} GROUP BY {keys} HAVING {having}""",
    )


def _histogram(source_ctes: str, source: str, x: str, facets: list[str], where: str = "TRUE") -> str:
    fsel = ", ".join(facets)
    fsel_c = (fsel + ", ") if facets else ""
    join = " AND ".join([f"g.{f} IS NOT DISTINCT FROM c.{f}" for f in facets] + ["g.bin = c.bin"])
    facet_rows = f"SELECT DISTINCT {fsel} FROM _data" if facets else "SELECT 1 AS _one"
    return _with(
        source_ctes
        + f""",
_data AS (SELECT {fsel_c}CAST({x} AS DOUBLE) AS _x FROM {source} WHERE ({where}) AND {x} IS NOT NULL),
_range AS (SELECT min(_x) AS lo, max(_x) AS hi, max(_x) - min(_x) AS rng FROM _data),
_binned AS (
  SELECT {fsel_c}CASE WHEN (SELECT rng FROM _range) = 0 THEN 0 ELSE
    least(greatest(CAST(ceil((2.0 * (_x - (SELECT lo FROM _range)) * 29.0 - (SELECT rng FROM _range))
                              / (2.0 * (SELECT rng FROM _range))) AS INTEGER), 0), 29) END AS bin
  FROM _data),
c AS (SELECT {fsel_c}bin, count(*) AS n FROM _binned GROUP BY ALL),
_facets AS ({facet_rows}),
g AS (SELECT f.*, CAST(b.bin AS INTEGER) AS bin FROM _facets f,
      (SELECT unnest(generate_series(0, CASE WHEN (SELECT rng FROM _range) = 0 THEN 0 ELSE 29 END)) AS bin) b
      WHERE (SELECT lo FROM _range) IS NOT NULL)""",
        f"""SELECT {', '.join('g.' + f for f in facets) + ', ' if facets else ''}g.bin,
          CASE WHEN (SELECT rng FROM _range) = 0 THEN (SELECT lo FROM _range)
               ELSE (SELECT lo FROM _range) + (g.bin - 0.5) * ((SELECT rng FROM _range) / 29.0) END AS lower,
          CASE WHEN (SELECT rng FROM _range) = 0 THEN (SELECT lo FROM _range)
               ELSE (SELECT lo FROM _range) + (g.bin + 0.5) * ((SELECT rng FROM _range) / 29.0) END AS upper,
          CAST(coalesce(c.n, 0) AS BIGINT) AS n
        FROM g LEFT JOIN c ON {join}""",
    )


def _levels(cols: list[str]) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS variable, CAST({c} AS VARCHAR) AS level FROM histories" for c in cols
    )
    nulls = " UNION ALL ".join(f"SELECT '{c}' AS variable, NULL AS level, 0 AS n" for c in cols)
    return _with(
        HISTORIES_CTE
        + f""",
_long AS ({parts}),
_counts AS (SELECT variable, level, count(*) AS n FROM _long GROUP BY ALL UNION ALL {nulls}),
_merged AS (SELECT variable, level, sum(n) AS n FROM _counts GROUP BY ALL)""",
        """SELECT variable, level, CAST(n AS BIGINT) AS n,
          CASE WHEN level IS NOT NULL THEN
            100.0 * n / sum(CASE WHEN level IS NOT NULL THEN n END) OVER (PARTITION BY variable) END AS pct
        FROM _merged""",
    )


_HIST_COLS = ", ".join(_PANEL_COLS + ["n_corrected"])

CURRENT_PANEL_SQL = _with(CURRENT_PANEL_CTE, "SELECT * FROM current_panel")
APPLY_CORRECTIONS_SQL = _with(CORRECTED_PANEL_CTE, "SELECT * FROM corrected_panel")
KEEP_MIN_OBSERVATIONS_SQL = _with(
    HISTORIES_CTE, f"SELECT * FROM _kept WHERE n_rows >= {cb.MIN_OBSERVATIONS}"
)
PERSON_ROW_COUNTS_SQL = _with(
    CORRECTED_PANEL_CTE,
    f"""SELECT idpers, CAST(count(*) AS BIGINT) AS n, min(year) AS first_year, max(year) AS last_year,
              CAST(max(year) - min(year) + 1 - count(*) AS BIGINT) AS gap_waves
       FROM corrected_panel GROUP BY idpers HAVING count(*) >= {cb.MIN_OBSERVATIONS}""",
)
FILL_CHILD_COUNT_SQL = _with(HISTORIES_CTE, "SELECT idpers, year, ownkid, ownkid_new FROM _filled")
OBSERVATION_INDEX_SQL = _with(
    CORRECTED_PANEL_CTE,
    "SELECT idpers, year, CAST(row_number() OVER (PARTITION BY idpers ORDER BY year) AS INTEGER) AS obs_index "
    "FROM corrected_panel",
)
RUNNING_CHILD_SUM_SQL = _with(HISTORIES_CTE, "SELECT idpers, year, ownkid_new, running_sum FROM histories")
FIRST_CHILD_FLAG_SQL = _with(HISTORIES_CTE, "SELECT idpers, year, running_sum, nbb_, first_child FROM histories")
PARENTHOOD_STATE_SQL = _with(HISTORIES_CTE, "SELECT idpers, year, parenthood FROM histories")
YEARS_SINCE_FIRST_CHILD_SQL = _with(
    HISTORIES_CTE, "SELECT idpers, year, event_year, years_since_first_child FROM histories"
)
FILL_CANTON_UPDOWN_SQL = _with(
    CORRECTED_PANEL_CTE,
    f"""SELECT idpers, year, canton, CAST(coalesce(
          first_value(CASE WHEN canton BETWEEN 1 AND 26 THEN canton END IGNORE NULLS) OVER ({_FUTURE}),
          last_value(CASE WHEN canton BETWEEN 1 AND 26 THEN canton END IGNORE NULLS) OVER ({_PAST})) AS INTEGER)
          AS canton_filled
       FROM corrected_panel""",
)
PANEL_HISTORIES_SQL = _with(
    HISTORIES_CTE,
    f"SELECT {_HIST_COLS}, ownkid_new, parenthood, first_child, years_since_first_child, obs_index FROM histories",
)
DECODE_DEMOGRAPHICS_SQL = _with(
    HISTORIES_CTE, "SELECT idpers, year, sex_fct, marriage, separation, langregion, commune_type FROM histories"
)
POLIDEOLOGY_CLASSIFY_SQL = _with(HISTORIES_CTE, "SELECT idpers, year, p_p10, polideology FROM histories")
SUPPORT_BANDS_SQL = _with(
    HISTORIES_CTE,
    "SELECT idpers, year, partner_support, relatives_support, housework_satisfaction FROM histories",
)
SLEEP_PROBLEMS_HARMONIZE_SQL = _with(
    HISTORIES_CTE, "SELECT idpers, year, p_c06, p_c06a, sleep_problems FROM histories"
)
GLOBAL_INCOME_MEDIAN_SQL = _with(
    CORRECTED_PANEL_CTE,
    "SELECT CAST(median(iptotni) AS DOUBLE) AS median_income, CAST(count(iptotni) AS BIGINT) AS n FROM corrected_panel",
)
INCOME_MEDIAN_SPLIT_SQL = _with(HISTORIES_CTE, "SELECT idpers, year, iptotni, income_level FROM histories")
CLEAN_SENTINELS_SQL = _with(
    HISTORIES_CTE,
    "SELECT idpers, year, edyear_clean AS edyear, hpyprtnr_depvar, lifesat_depvar FROM histories",
)
INFER_LEVELS_SQL = _with(
    HISTORIES_CTE
    + """,
_vals AS (
  SELECT DISTINCT 'p_n04' AS variable, CAST(p_n04 AS DOUBLE) AS num, CAST(p_n04 AS VARCHAR) AS level
    FROM histories WHERE p_n04 >= 0
  UNION SELECT DISTINCT 'p_n14', CAST(p_n14 AS DOUBLE), CAST(p_n14 AS VARCHAR) FROM histories WHERE p_n14 >= 0
  UNION SELECT DISTINCT 'p_f04', CAST(p_f04 AS DOUBLE), CAST(p_f04 AS VARCHAR) FROM histories WHERE p_f04 >= 0
  UNION SELECT DISTINCT 'income_level', NULL, income_level FROM histories WHERE income_level IS NOT NULL)""",
    """SELECT variable, level,
         CAST(row_number() OVER (PARTITION BY variable ORDER BY num NULLS LAST, level) AS INTEGER) AS position
       FROM _vals""",
)
PARENT_FLAG_SQL = _with(
    HISTORIES_CTE,
    """SELECT idpers, year, child_total,
         CASE WHEN child_total > 0 THEN 'parent' ELSE 'non_parent' END AS parent
       FROM (SELECT idpers, year,
               CAST(sum(coalesce(ownkid, 0)) OVER (PARTITION BY idpers) AS BIGINT) AS child_total FROM histories)""",
)

HAPPINESS_EVENT_STUDY_SQL = _profile(
    "years_since_first_child, sex_fct", "hpyprtnr_depvar", "mean_hpyprtnr", "n_non_missing_hpyprtnr",
    where="sex_fct != 'other'",
)
HAPPINESS_EVENT_STUDY_BY_REGION_SQL = _profile(
    "years_since_first_child, sex_fct, langregion", "hpyprtnr_depvar", "mean_hpyprtnr", "n_non_missing_hpyprtnr",
    where="sex_fct != 'other'",
)
HAPPINESS_BY_AGE_SQL = _profile("parenthood, age", "hpyprtnr_depvar", "mean_hpyprtnr", "n_non_missing_hpyprtnr")
HAPPINESS_BY_SLEEP_SQL = _profile(
    "parenthood, sleep_problems, age", "hpyprtnr_depvar", "mean_hpyprtnr", "n_non_missing_hpyprtnr",
    having="sleep_problems IS NOT NULL",
)
HAPPINESS_BY_HOUSEWORK_SQL = _profile(
    "parenthood, housework_satisfaction, age", "hpyprtnr_depvar", "mean_hpyprtnr", "n_non_missing_hpyprtnr",
    having="housework_satisfaction IS NOT NULL",
)
HAPPINESS_BY_SUPPORT_SQL = _profile(
    "parenthood, partner_support, age", "hpyprtnr_depvar", "mean_hpyprtnr", "n_non_missing_hpyprtnr",
    having="partner_support IS NOT NULL",
)
SATISFACTION_BY_AGE_SQL = _profile("parenthood, age", "lifesat_depvar", "mean_lifesat", None, where="age > 16")
SATISFACTION_EVENT_STUDY_SQL = _profile(
    "years_since_first_child, sex_fct", "lifesat_depvar", "mean_lifesat", "n_non_missing_lifesat"
)
_LIM_X, _LIM_Y = cb.CURVE_LIMITS["happiness_event_study"]
CENSORED_EVENT_POINTS_SQL = _profile(
    "years_since_first_child, sex_fct", "hpyprtnr_depvar", "mean_hpyprtnr", "n_non_missing_hpyprtnr",
    where="sex_fct != 'other'",
    having=f"years_since_first_child BETWEEN {_LIM_X[0]} AND {_LIM_X[1]} "
    f"AND avg(hpyprtnr_depvar) BETWEEN {_LIM_Y[0]} AND {_LIM_Y[1]}",
)

AGE_DISTRIBUTION_SQL = _histogram(HISTORIES_CTE, "histories", "age", ["parenthood", "sex_fct"], "sex_fct != 'other'")
AGE_AT_FIRST_CHILD_SQL = _histogram(HISTORIES_CTE, "histories", "age", ["sex_fct"], "first_child = 1")
PERSON_MEAN_HAPPINESS_SQL = _with(
    HISTORIES_CTE,
    """SELECT idpers, avg(hpyprtnr_depvar) AS mean_hpyprtnr, CAST(count(*) AS BIGINT) AS n_waves,
              CAST(count(hpyprtnr_depvar) AS BIGINT) AS n_answers
       FROM histories GROUP BY idpers""",
)
HAPPINESS_DISTRIBUTION_SQL = _histogram(
    HISTORIES_CTE + ",\n_persons AS (SELECT idpers, avg(hpyprtnr_depvar) AS m FROM histories GROUP BY idpers)",
    "_persons",
    "m",
    [],
)
SUPPORT_SUMMARY_SQL = _levels(["partner_support", "relatives_support", "housework_satisfaction"])
DEMOGRAPHIC_SUMMARY_SQL = _levels(["sex_fct", "marriage", "separation", "langregion", "parenthood", "income_level"])
NUMERIC_SUMMARY_SQL = _with(
    HISTORIES_CTE
    + """,
_long AS (
  SELECT 'age' AS variable, CAST(age AS DOUBLE) AS v FROM histories
  UNION ALL SELECT 'edyear', CAST(edyear_clean AS DOUBLE) FROM histories
  UNION ALL SELECT 'iptotni', iptotni FROM histories
  UNION ALL SELECT 'hpyprtnr_depvar', CAST(hpyprtnr_depvar AS DOUBLE) FROM histories
  UNION ALL SELECT 'lifesat_depvar', CAST(lifesat_depvar AS DOUBLE) FROM histories)""",
    """SELECT variable, CAST(count(*) - count(v) AS BIGINT) AS n_missing, avg(v) AS mean, stddev_samp(v) AS sd,
         min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3, max(v) AS max
       FROM _long GROUP BY variable""",
)

STRATIFIED_SPLIT_SQL = _with(
    HISTORIES_CTE
    + f""",
_q AS (SELECT list_sort(list_distinct(quantile_cont(hpyprtnr_depvar, [0.25, 0.5, 0.75]))) AS cuts
       FROM histories WHERE hpyprtnr_depvar IS NOT NULL),
_s AS (
  SELECT idpers, year,
    CASE WHEN hpyprtnr_depvar IS NULL THEN 0
         ELSE 1 + len(list_filter(_q.cuts, lambda c: c < hpyprtnr_depvar)) END AS stratum,
    md5('{cb.SPLIT_SEED}:' || CAST(idpers AS VARCHAR) || ':' || CAST(year AS VARCHAR)) AS h
  FROM histories, _q),
_r AS (SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h) AS r, count(*) OVER (PARTITION BY stratum) AS m
       FROM _s)""",
    f"""SELECT idpers, year, CAST(stratum AS INTEGER) AS stratum,
         CASE WHEN r <= floor({cb.SPLIT_PROP} * m) THEN 'train' ELSE 'test' END AS split FROM _r""",
)

_QUALITY_CODED = ", ".join(repr(v) for v in cb.CODED_VARIABLES)


def _unpivot(cols: list[str], keys: str = "") -> str:
    sel = (keys + ", ") if keys else ""
    return " UNION ALL ".join(
        f"SELECT {sel}'{c}' AS variable, CAST({c} AS INTEGER) AS value FROM current_panel" for c in cols
    )


CODE_VALIDATION_SQL = _with(
    CURRENT_PANEL_CTE
    + f""",
_long AS ({_unpivot(cb.CODED_VARIABLES + cb.SCALE_VARIABLES)}),
_counts AS (SELECT variable, value, count(*) AS n FROM _long WHERE value IS NOT NULL GROUP BY ALL)""",
    f"""SELECT variable, value, CAST(n AS BIGINT) AS n FROM _counts
       WHERE (variable IN ({_QUALITY_CODED})
              AND NOT EXISTS (SELECT 1 FROM code_labels l WHERE l.variable = _counts.variable AND l.code = _counts.value))
          OR (variable IN ({', '.join(repr(v) for v in cb.SCALE_VARIABLES)})
              AND NOT (value BETWEEN 0 AND 10 OR value IN ({', '.join(str(c) for c in cb.NONRESPONSE_CODES)})))""",
)
DECODE_CODES_FROM_LABELS_SQL = _with(
    CURRENT_PANEL_CTE
    + f""",
_long AS ({_unpivot(cb.CODED_VARIABLES, 'idpers, year')}),
_labels AS (SELECT variable, code, min(label) AS label, min(level_order) AS level_order FROM code_labels GROUP BY ALL)""",
    """SELECT l.idpers, l.year, l.variable, l.value AS code, b.label, b.level_order,
         CASE WHEN l.value IS NULL THEN 'missing' WHEN b.label IS NULL THEN 'unlisted'
              WHEN b.level_order IS NULL THEN 'nonresponse' ELSE 'valid' END AS status
       FROM _long l LEFT JOIN _labels b ON l.variable = b.variable AND l.value = b.code""",
)


def _coverage_sql() -> str:
    parts = []
    for item in cb.COVERAGE_ITEMS:
        template = ("p$$" + item[2:]) if item.startswith("p_") else (item + "$$")
        parts.append(
            f"""SELECT '{item}' AS item, year, CAST(count(*) AS BIGINT) AS rows,
                  CAST(count(CASE WHEN {item} >= 0 THEN 1 END) AS BIGINT) AS valid,
                  CAST(count(CASE WHEN {item} < 0 THEN 1 END) AS BIGINT) AS nonresponse,
                  CAST(count(*) - count({item}) AS BIGINT) AS missing,
                  (SELECT first(present) FROM wave_variables w WHERE w.template = '{template}'
                     AND w.year = current_panel.year) AS asked
                FROM current_panel GROUP BY year"""
        )
    return _with(CURRENT_PANEL_CTE, " UNION ALL ".join(parts))


WAVE_ITEM_COVERAGE_SQL = _coverage_sql()
DELIVERY_RECONCILIATION_SQL = """
WITH found AS (
  SELECT delivery_id, count(*) AS rows_found, count(DISTINCT (idpers, year)) AS distinct_pairs
  FROM person_waves GROUP BY delivery_id)
SELECT coalesce(d.delivery_id, f.delivery_id) AS delivery_id, d.year, d.kind, d.row_count AS expected,
       CAST(coalesce(f.rows_found, 0) AS BIGINT) AS rows_found,
       CAST(coalesce(f.distinct_pairs, 0) AS BIGINT) AS distinct_pairs,
       CASE WHEN d.delivery_id IS NULL THEN 'unknown_delivery'
            WHEN coalesce(f.rows_found, 0) = d.row_count THEN 'ok' ELSE 'mismatch' END AS status
FROM deliveries d FULL OUTER JOIN found f ON d.delivery_id = f.delivery_id
"""
_CONTENT = ", ".join(c for c in _PANEL_COLS if c not in ("idpers", "year", "delivery_id", "delivered_at"))
LATE_AND_RESENT_ROWS_SQL = f"""
WITH own AS (SELECT year, delivery_id FROM deliveries WHERE kind = 'wave'),
rows AS (
  SELECT p.year, count(*) AS rows,
         count(CASE WHEN NOT EXISTS (SELECT 1 FROM own o WHERE o.year = p.year AND o.delivery_id = p.delivery_id)
                    THEN 1 END) AS late_rows
  FROM person_waves p GROUP BY p.year),
pairs AS (
  SELECT idpers, year, count(DISTINCT delivery_id) AS deliveries,
         count(DISTINCT struct_pack({_CONTENT})) AS versions
  FROM person_waves GROUP BY idpers, year),
per_year AS (
  SELECT year, count(*) AS resent_pairs, count(CASE WHEN versions >= 2 THEN 1 END) AS changed_pairs
  FROM pairs WHERE deliveries >= 2 GROUP BY year)
SELECT r.year, CAST(r.rows AS BIGINT) AS rows, CAST(r.late_rows AS BIGINT) AS late_rows,
       CAST(coalesce(p.resent_pairs, 0) AS BIGINT) AS resent_pairs,
       CAST(coalesce(p.changed_pairs, 0) AS BIGINT) AS changed_pairs
FROM rows r LEFT JOIN per_year p ON r.year = p.year
"""
HOUSEHOLD_JOIN_CHECK_SQL = _with(
    CURRENT_PANEL_CTE + ",\n_hh AS (SELECT idhous, year, count(*) AS k FROM households GROUP BY ALL)",
    """SELECT p.idpers, p.year, p.idhous, CAST(coalesce(h.k, 0) AS BIGINT) AS matches
       FROM current_panel p LEFT JOIN _hh h ON p.idhous = h.idhous AND p.year = h.year
       WHERE coalesce(h.k, 0) != 1""",
)
HOUSEHOLD_ATTACH_SQL = _with(
    CORRECTED_PANEL_CTE + ",\n_hh AS (SELECT DISTINCT * FROM households)",
    """SELECT p.*, h.canton AS hh_canton, h.com2_ AS hh_com2, h.nbpers AS hh_size, h.h_h01 AS hh_tenure,
              h.ihtyni AS hh_income,
              CASE WHEN p.canton IS NOT NULL AND h.canton IS NOT NULL THEN p.canton != h.canton END AS canton_differs
       FROM corrected_panel p LEFT JOIN _hh h ON p.idhous = h.idhous AND p.year = h.year""",
)
NORMALIZE_NAMES_SQL = """
SELECT template,
       CASE WHEN suffix(template, '$$') THEN template[1:length(template) - 2] ELSE template END AS name,
       CAST(count(DISTINCT CASE WHEN present THEN year END) AS BIGINT) AS n_waves
FROM wave_variables GROUP BY template
"""
RESOLVE_WAVE_COLUMNS_SQL = """
WITH w AS (SELECT DISTINCT template, year, column_name, present, label FROM wave_variables)
SELECT template, year,
       replace(template, '$$', lpad(CAST(year % 100 AS VARCHAR), 2, '0')) AS resolved,
       replace(template, '$$', lpad(CAST(year % 100 AS VARCHAR), 2, '0')) = column_name AS matches,
       present AS asked,
       lower(regexp_replace(label, '^\\s+|\\s+$', '', 'g')) AS label_clean
FROM w
"""
INCREMENTAL_PANEL_UPSERT_SQL = _with(CURRENT_PANEL_CTE, "SELECT *, delivery_id AS merged_delivery_id FROM current_panel")
STREAMING_PANEL_INGEST_SQL = CURRENT_PANEL_SQL
STREAMING_EVENT_STUDY_PROFILE_SQL = HAPPINESS_EVENT_STUDY_SQL

SCAN_WAVES_SQL = _with(CURRENT_PANEL_CTE, "SELECT * FROM current_panel WHERE year BETWEEN 1999 AND 2004")
CORRECTION_AUDIT_SQL = _with(
    CORRECTED_PANEL_CTE,
    f"""SELECT c.correction_id, c.idpers, c.variable,
      count(h.idpers) AS rows_matched,
      count(CASE WHEN h._rn = 1 THEN 1 END) AS rows_won,
      count(CASE WHEN h._rn = 1 AND h.old IS DISTINCT FROM c.new_value THEN 1 END) AS rows_changed,
      CASE WHEN count(h.idpers) = 0 THEN 'unmatched'
           WHEN count(CASE WHEN h._rn = 1 THEN 1 END) = 0 THEN 'overruled' ELSE 'applied' END AS status
    FROM corrections c LEFT JOIN (
      SELECT p.idpers, p.year, x.correction_id,
        CASE x.variable {' '.join(f"WHEN '{v}' THEN p.{v}" for v in _CORRECTABLE)} END AS old,
        row_number() OVER (PARTITION BY p.idpers, p.year, x.variable ORDER BY x.entered_at DESC, x.correction_id DESC) AS _rn
      FROM current_panel p JOIN corrections x
        ON p.idpers = x.idpers AND (x.year IS NULL OR x.year = p.year) AND (x.age IS NULL OR x.age = p.age)
      WHERE x.variable IN ({', '.join(repr(v) for v in _CORRECTABLE)})) h ON h.correction_id = c.correction_id
    GROUP BY c.correction_id, c.idpers, c.variable""",
)
PANEL_RETENTION_SQL = _with(
    CURRENT_PANEL_CTE
    + """,
_p AS (SELECT idpers, min(year) AS entry_year, max(year) AS last FROM current_panel GROUP BY idpers),
_e AS (SELECT _p.*, CASE WHEN c.p_f54 >= 0 THEN c.p_f54 END AS happy
       FROM _p JOIN current_panel c ON c.idpers = _p.idpers AND c.year = _p.entry_year),
_grid AS (SELECT e.entry_year, y.year FROM (SELECT DISTINCT entry_year FROM _p) e,
          (SELECT CAST(unnest(generate_series(1999, 2022)) AS INTEGER) AS year) y
          WHERE y.year BETWEEN e.entry_year AND (SELECT max(year) FROM current_panel))""",
    """SELECT g.entry_year, g.year, count(*) AS entered,
      (SELECT count(*) FROM current_panel c JOIN _p ON c.idpers = _p.idpers
       WHERE c.year = g.year AND _p.entry_year = g.entry_year) AS interviewed,
      count(CASE WHEN e.last >= g.year THEN 1 END) AS retained,
      count(CASE WHEN e.last >= g.year THEN 1 END) / count(*) AS retention,
      avg(CASE WHEN e.last >= g.year THEN e.happy END) AS entry_happiness
    FROM _grid g JOIN _e e ON e.entry_year = g.entry_year GROUP BY g.entry_year, g.year""",
)
HAPPINESS_EVENT_STUDY_BALANCED_SQL = _profile(
    "years_since_first_child, sex_fct", "hpyprtnr_depvar", "mean_hpyprtnr", "n_non_missing_hpyprtnr",
    """sex_fct IN ('man', 'woman') AND idpers IN (
      SELECT idpers FROM histories WHERE sex_fct IN ('man', 'woman') AND years_since_first_child BETWEEN -2 AND 5
      GROUP BY idpers HAVING count(DISTINCT years_since_first_child) = 8)""",
)
PARENTS_VS_CHILDLESS_SQL = _with(
    HISTORIES_CTE
    + """,
_childless AS (
  SELECT sex_fct, age, year, avg(hpyprtnr_depvar) AS m FROM histories
  WHERE age >= 0 AND hpyprtnr_depvar IS NOT NULL
    AND idpers NOT IN (SELECT idpers FROM histories WHERE parenthood = 'has_children')
  GROUP BY ALL)""",
    """SELECT h.years_since_first_child, h.sex_fct, count(*) AS n, count(c.m) AS n_matched,
      avg(CASE WHEN c.m IS NOT NULL THEN hpyprtnr_depvar END) AS mean_parents, avg(c.m) AS mean_childless,
      avg(CASE WHEN c.m IS NOT NULL THEN hpyprtnr_depvar END) - avg(c.m) AS difference
    FROM histories h LEFT JOIN _childless c USING (sex_fct, age, year)
    WHERE years_since_first_child IS NOT NULL AND hpyprtnr_depvar IS NOT NULL AND h.sex_fct IN ('man', 'woman')
    GROUP BY ALL""",
)


def _wave_file_select(year: int) -> str:
    yy, columns = f"{year % 100:02d}", []
    for name in WAVE_FILE_PANEL.fieldNames():
        if name == "year":
            own = str(year)
        elif name in ("idpers", "generation", "iptotni", "iwyni"):
            own = name
        elif (name == "p_c06" and year > 2004) or (name == "p_c06a" and year < 2004):
            own = "NULL"
        else:
            own = f"{name[0]}{yy}{name[2:]}" if name[:2] in ("p_", "h_") else f"{name}{yy}"
        columns.append(f"{own} AS {name}")
    return f"SELECT {', '.join(columns)} FROM wave_{year}"


MERGE_WAVE_FILES_SQL = " UNION ALL ".join(map(_wave_file_select, WAVE_FILE_YEARS))

PANEL_VERSIONS_SQL = f"""
WITH versions AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY idpers, year, delivered_at ORDER BY delivery_id DESC, {_TIEBREAK}) AS _rn
    FROM person_waves WHERE year BETWEEN {cb.FIRST_WAVE} AND {cb.LAST_WAVE})
  WHERE _rn = 1)
SELECT *, CAST(row_number() OVER w AS INTEGER) AS version, lead(delivered_at) OVER w AS replaced_at
FROM versions WINDOW w AS (PARTITION BY idpers, year ORDER BY delivered_at)
"""

SUSPECT_ANSWERS_SQL = _with(
    CORRECTED_PANEL_CTE
    + """,
sexes AS (SELECT idpers, sex, count(*) AS n FROM corrected_panel WHERE sex BETWEEN 1 AND 3 GROUP BY ALL),
usual AS (SELECT idpers, CASE WHEN count(*) = 1 THEN min(sex) END AS sex
  FROM (SELECT * FROM sexes QUALIFY n = max(n) OVER (PARTITION BY idpers)) GROUP BY idpers),
births AS (SELECT idpers, median(year - age) AS born FROM corrected_panel WHERE age >= 0 GROUP BY idpers)""",
    """SELECT idpers, year, 'sex' AS variable, p.sex AS value FROM corrected_panel p JOIN usual u USING (idpers)
      WHERE p.sex BETWEEN 1 AND 3 AND p.sex IS DISTINCT FROM u.sex
    UNION ALL SELECT idpers, year, 'age', age FROM corrected_panel JOIN births USING (idpers)
      WHERE age >= 0 AND abs(year - age - born) > 1
    UNION ALL SELECT idpers, year, 'ownkid', ownkid FROM corrected_panel p WHERE ownkid >= 0 AND EXISTS
      (SELECT 1 FROM corrected_panel q WHERE q.idpers = p.idpers AND q.year < p.year AND q.ownkid > p.ownkid)
    UNION ALL SELECT idpers, year, 'nbb_', nbb_ FROM corrected_panel WHERE nbb_ = 1 AND ownkid = 0""",
)

CHILDLESS_BY_AGE_SQL = _with(
    HISTORIES_CTE
    + """,
steps AS (SELECT *, lag(parenthood) OVER (PARTITION BY idpers ORDER BY year) AS before FROM histories),
ages AS (SELECT sex_fct, age, count(*) AS at_risk, count(*) FILTER (parenthood = 'has_children') AS first_children
  FROM steps WHERE before = 'no_children' AND age >= 0 AND sex_fct IN ('man', 'woman') GROUP BY ALL)""",
    """SELECT a.*, first_children / at_risk AS rate, (SELECT product(1 - b.first_children / b.at_risk) FROM ages b
      WHERE b.sex_fct = a.sex_fct AND b.age <= a.age) AS still_childless FROM ages a""",
)

COUPLE_HAPPINESS_SQL = _with(
    HISTORIES_CTE
    + """,
partners AS (SELECT * FROM histories WHERE civsta IN (2, 6) QUALIFY count(*) OVER (PARTITION BY idhous, year) = 2),
couples AS (SELECT greatest(m.years_since_first_child, w.years_since_first_child) AS years_since_first_child,
    m.hpyprtnr_depvar AS man, w.hpyprtnr_depvar AS woman
  FROM partners m JOIN partners w USING (idhous, year) WHERE m.sex_fct = 'man' AND w.sex_fct = 'woman'),
known AS (SELECT * FROM couples WHERE man IS NOT NULL AND woman IS NOT NULL)""",
    """SELECT c.years_since_first_child, c.couples, coalesce(k.answered, 0) AS answered, k.mean_man, k.mean_woman, k.mean_gap
    FROM (SELECT years_since_first_child, count(*) AS couples FROM couples GROUP BY ALL) c LEFT JOIN
      (SELECT years_since_first_child, count(*) AS answered, avg(man) AS mean_man, avg(woman) AS mean_woman,
        avg(abs(man - woman)) AS mean_gap FROM known GROUP BY ALL) k
      ON c.years_since_first_child IS NOT DISTINCT FROM k.years_since_first_child""",
)


def oracle_queries() -> dict[str, str]:
    """Query name -> reference SQL, for every query SQL states exactly."""
    return {
        "current_panel": CURRENT_PANEL_SQL,
        "apply_corrections": APPLY_CORRECTIONS_SQL,
        "keep_min_observations": KEEP_MIN_OBSERVATIONS_SQL,
        "person_row_counts": PERSON_ROW_COUNTS_SQL,
        "fill_child_count": FILL_CHILD_COUNT_SQL,
        "observation_index": OBSERVATION_INDEX_SQL,
        "running_child_sum": RUNNING_CHILD_SUM_SQL,
        "first_child_flag": FIRST_CHILD_FLAG_SQL,
        "parenthood_state": PARENTHOOD_STATE_SQL,
        "years_since_first_child": YEARS_SINCE_FIRST_CHILD_SQL,
        "fill_canton_updown": FILL_CANTON_UPDOWN_SQL,
        "panel_histories": PANEL_HISTORIES_SQL,
        "decode_demographics": DECODE_DEMOGRAPHICS_SQL,
        "polideology_classify": POLIDEOLOGY_CLASSIFY_SQL,
        "support_bands": SUPPORT_BANDS_SQL,
        "sleep_problems_harmonize": SLEEP_PROBLEMS_HARMONIZE_SQL,
        "global_income_median": GLOBAL_INCOME_MEDIAN_SQL,
        "income_median_split": INCOME_MEDIAN_SPLIT_SQL,
        "clean_sentinels": CLEAN_SENTINELS_SQL,
        "infer_levels": INFER_LEVELS_SQL,
        "parent_flag": PARENT_FLAG_SQL,
        "happiness_event_study": HAPPINESS_EVENT_STUDY_SQL,
        "happiness_event_study_by_region": HAPPINESS_EVENT_STUDY_BY_REGION_SQL,
        "happiness_by_age": HAPPINESS_BY_AGE_SQL,
        "happiness_by_sleep": HAPPINESS_BY_SLEEP_SQL,
        "happiness_by_housework": HAPPINESS_BY_HOUSEWORK_SQL,
        "happiness_by_support": HAPPINESS_BY_SUPPORT_SQL,
        "satisfaction_by_age": SATISFACTION_BY_AGE_SQL,
        "satisfaction_event_study": SATISFACTION_EVENT_STUDY_SQL,
        "censored_event_points": CENSORED_EVENT_POINTS_SQL,
        "age_distribution": AGE_DISTRIBUTION_SQL,
        "age_at_first_child": AGE_AT_FIRST_CHILD_SQL,
        "person_mean_happiness": PERSON_MEAN_HAPPINESS_SQL,
        "happiness_distribution": HAPPINESS_DISTRIBUTION_SQL,
        "support_summary": SUPPORT_SUMMARY_SQL,
        "demographic_summary": DEMOGRAPHIC_SUMMARY_SQL,
        "numeric_summary": NUMERIC_SUMMARY_SQL,
        "code_validation": CODE_VALIDATION_SQL,
        "decode_codes_from_labels": DECODE_CODES_FROM_LABELS_SQL,
        "wave_item_coverage": WAVE_ITEM_COVERAGE_SQL,
        "delivery_reconciliation": DELIVERY_RECONCILIATION_SQL,
        "late_and_resent_rows": LATE_AND_RESENT_ROWS_SQL,
        "household_join_check": HOUSEHOLD_JOIN_CHECK_SQL,
        "household_attach": HOUSEHOLD_ATTACH_SQL,
        "normalize_names": NORMALIZE_NAMES_SQL,
        "resolve_wave_columns": RESOLVE_WAVE_COLUMNS_SQL,
        "incremental_panel_upsert": INCREMENTAL_PANEL_UPSERT_SQL,
        "streaming_panel_ingest": STREAMING_PANEL_INGEST_SQL,
        "streaming_event_study_profile": STREAMING_EVENT_STUDY_PROFILE_SQL,
        "scan_waves": SCAN_WAVES_SQL,
        "correction_audit": CORRECTION_AUDIT_SQL,
        "panel_retention": PANEL_RETENTION_SQL,
        "happiness_event_study_balanced": HAPPINESS_EVENT_STUDY_BALANCED_SQL,
        "parents_vs_childless": PARENTS_VS_CHILDLESS_SQL,
        "merge_wave_files": MERGE_WAVE_FILES_SQL,
        "panel_versions": PANEL_VERSIONS_SQL,
        "suspect_answers": SUSPECT_ANSWERS_SQL,
        "childless_by_age": CHILDLESS_BY_AGE_SQL,
        "couple_happiness": COUPLE_HAPPINESS_SQL,
    }
