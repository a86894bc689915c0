"""Shared fragments for the DuckDB statements that state what the cleaning reports return.

The statements read tables registered as views under their own names and serve
as independent checks of the Spark plans.
"""

from gradewell.columns import MEASUREMENTS

M = MEASUREMENTS
MEASURE_LIST = ", ".join(M)


def not_missing(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}))"


COMPLETE_MEASURES = " AND ".join(not_missing(c) for c in M)
COMPLETE_MODEL = COMPLETE_MEASURES + " AND nutrition_grade_fr IS NOT NULL"


def fence_columns(prefix: str = "") -> str:
    parts = []
    for i, c in enumerate(M):
        parts.append(f"quantile_cont({prefix}{c}, 0.25) AS q1_{i}, quantile_cont({prefix}{c}, 0.75) AS q3_{i}")
    return ", ".join(parts)


def inside_fences(row: str = "c", f: str = "f") -> str:
    """A value stays unless strictly outside a fence; a NaN fence (IEEE) excludes nothing."""
    parts = []
    for i, c in enumerate(M):
        lower = f"({f}.q1_{i} - 1.5 * ({f}.q3_{i} - {f}.q1_{i}))"
        upper = f"({f}.q3_{i} + 1.5 * ({f}.q3_{i} - {f}.q1_{i}))"
        parts.append(f"({row}.{c} >= {lower} OR isnan({lower})) AND ({row}.{c} <= {upper} OR isnan({upper}))")
    return " AND ".join(parts)


GRADE_CODE = "list_position(['a','b','c','d','e'], lower(nutrition_grade_fr)) - 1"
RATIO = ("CASE WHEN fat_100g IS NULL OR carbohydrates_100g IS NULL "
         "OR carbohydrates_100g + 1e-6 = 0 THEN NULL "
         "ELSE fat_100g / (carbohydrates_100g + 1e-6) END")

# Model-ready rows exactly as the preprocessing job produces them.
PREPROCESSED = f"""
WITH complete AS (
  SELECT {MEASURE_LIST}, nutrition_grade_fr FROM food_products WHERE {COMPLETE_MODEL}),
f AS (SELECT {fence_columns()} FROM complete),
kept AS (SELECT c.* FROM complete c, f WHERE {inside_fences()})
SELECT {MEASURE_LIST}, CAST({GRADE_CODE} AS BIGINT) AS nutrition_grade_fr, {RATIO} AS fat_carb_ratio
FROM kept WHERE {GRADE_CODE} >= 0
"""
