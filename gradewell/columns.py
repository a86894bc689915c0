"""Column roles of the nutrition tables and the grade code book."""

from __future__ import annotations

from dataclasses import dataclass, field

# The seven per-100 g measurements the grade models read, in training order.
MEASUREMENTS: tuple[str, ...] = (
    "energy_kcal_100g",
    "fat_100g",
    "carbohydrates_100g",
    "sodium_100g",
    "fiber_100g",
    "proteins_100g",
    "sugars_100g",
)

# The raw grade label column; after encoding it holds the class code.
LABEL = "nutrition_grade_fr"

# The derived feature: fat over carbohydrates with a guarded denominator.
RATIO = "fat_carb_ratio"
RATIO_NUMERATOR = "fat_100g"
RATIO_DENOMINATOR = "carbohydrates_100g"
RATIO_EPSILON = 1e-6

# Grade letters in class-code order: a=0 ... e=4. The codes are fixed, never fitted.
GRADES: tuple[str, ...] = ("a", "b", "c", "d", "e")

# The eight model features: the measurements and the ratio.
FEATURES: tuple[str, ...] = MEASUREMENTS + (RATIO,)

# Grouping columns of the partitioned export layout.
PARTITION_COLUMNS: tuple[str, ...] = ("year", "country")


@dataclass(frozen=True)
class ColumnRoles:
    """Which columns are measurements, which is the label, and how the ratio is built."""

    measurements: tuple[str, ...] = MEASUREMENTS
    label: str = LABEL
    ratio: str = RATIO
    ratio_numerator: str = RATIO_NUMERATOR
    ratio_denominator: str = RATIO_DENOMINATOR
    ratio_epsilon: float = RATIO_EPSILON
    grades: tuple[str, ...] = GRADES
    keys: tuple[str, ...] = field(default_factory=tuple)

    @property
    def features(self) -> tuple[str, ...]:
        return self.measurements + (self.ratio,)

    @property
    def model_columns(self) -> tuple[str, ...]:
        return self.measurements + (self.label,)


DEFAULT_ROLES = ColumnRoles()
