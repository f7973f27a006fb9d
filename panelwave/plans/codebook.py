"""Codebook of the parenthood study: labels, level orders, bands and plot limits.

These values define the study's variables and must stay exactly as written:
labels are compared case-sensitively downstream and level order decides the
baseline of every regression factor.
"""

from __future__ import annotations

# Sex codes and their labels, in level order.
SEX_LABELS = {1: "man", 2: "woman", 3: "other"}

# Language regions and the canton codes each one groups, in level order.
LANGUAGE_REGIONS = {
    "German-Speaking Cantons": [1, 2, 3, 4, 5, 6, 9, 12, 14, 15, 16, 17, 18, 19, 20, 22, 25, 26],
    "Bilingual Cantons": [7, 10, 24],
    "French-Speaking Cantons": [8, 11, 13, 23],
    "Italian-Speaking Cantons": [21],
}

# Civil status codes counted as married, and as separated (separated, divorced,
# partnership dissolved); codes from 1 up are valid answers.
MARRIED_CODES = [2]
SEPARATED_CODES = [3, 4, 7]
CIVSTA_VALID_FROM = 1

# Bands of the 0-10 support and satisfaction scales: (label, values), in level order.
PARTNER_SUPPORT_BANDS = [("low", [0, 1, 2, 3, 4, 5, 6]), ("moderate", [7, 8]), ("high", [9, 10])]
RELATIVES_SUPPORT_BANDS = [("low", [0, 1, 2, 3, 4]), ("moderate", [5, 6, 7]), ("high", [8, 9, 10])]
HOUSEWORK_BANDS = [("low", [0, 1, 2, 3, 4, 5, 6]), ("moderate", [7, 8]), ("high", [9, 10])]

# Years in which sleep problems were asked with the old yes/no item.
SLEEP_OLD_ITEM_YEARS = (1999, 2004)

# Waves of the panel.
FIRST_WAVE, LAST_WAVE = 1999, 2022

# Persons need at least this many corrected-panel rows to enter the histories.
MIN_OBSERVATIONS = 3

# Variables that hand-entered corrections may overwrite.
CORRECTABLE = ("sex", "ownkid", "age", "civsta", "edyear")

# Level orders of the regression factors; the first level is the baseline.
PARENTHOOD_LEVELS = ["no_children", "has_children"]
SLEEP_LEVELS = ["no", "yes"]
BAND_LEVELS = ["low", "moderate", "high"]
MARRIAGE_LEVELS = ["not_married", "married"]
SEPARATION_LEVELS = ["not_separated", "separated"]
SEX_LEVELS = ["man", "woman", "other"]
INCOME_LEVELS = ["above", "below"]

# Plot limits (x range; y range) of each smoothed curve; points outside leave the fit.
CURVE_LIMITS = {
    "happiness_by_age": ((25, 85), (7.5, 10)),
    "happiness_by_sleep": ((25, 85), (7.5, 10)),
    "happiness_by_housework": ((25, 80), (5, 10)),
    "happiness_by_support": ((25, 80), (5, 10)),
    "happiness_event_study": ((-5, 9), (7.5, 10)),
    "satisfaction_by_age": ((16, 85), (7, 9)),
    "satisfaction_event_study": ((-9, 9), (7, 9)),
}

# Span of the local regression and number of evaluation points per curve.
LOESS_SPAN = 0.75
LOESS_POINTS = 80

# Training share and seed of the stratified split.
SPLIT_PROP = 0.8
SPLIT_SEED = 42

# Coded person variables checked against the value-label table.
CODED_VARIABLES = ["sex", "civsta", "p_c06", "p_c06a", "nbb_", "com2_", "canton"]
# 0-10 scales, whose allowed values are 0-10 and the non-response codes.
SCALE_VARIABLES = ["p_p10", "p_f04", "p_n04", "p_n14", "p_f54", "p_c44", "p_c47"]
NONRESPONSE_CODES = [-1, -2, -3, -8]

# Items whose answers are counted per wave as valid, missing or non-response.
COVERAGE_ITEMS = ["p_p10", "p_c06", "p_c06a", "p_f04", "p_n04", "p_n14", "ownkid", "nbb_", "p_f54", "p_c44"]
