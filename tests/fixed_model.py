"""A one-round, five-class model small enough to check by hand."""

import pandas as pd

from gradewell.columns import FEATURES
from gradewell.ml.trees import TreeEnsemble, _normalise_nodes

# (class, feature, threshold, left leaf, right leaf, missing goes left, gain); None feature = one leaf.
SPLITS = [
    (0, "sugars_100g", 4.0, 0.5, -0.25, True, 8.0),
    (1, "fat_100g", 10.0, 0.375, -0.125, True, 7.0),
    (2, None, None, 0.125, None, None, None),
    (3, "sodium_100g", 1.5, -0.125, 0.375, False, 3.0),
    (4, "sugars_100g", 22.0, -0.25, 0.5, False, 4.0),
]

# (sugars, fat, sodium) -> expected class
CASES = [((1.0, 20.0, 1.0), 0), ((10.0, 5.0, 2.0), 1), ((4.0, 10.0, 1.0), 2),
         ((10.0, 20.0, None), 3), ((30.0, 20.0, 1.0), 4)]


def fixed_model(model_id: int = 7) -> TreeEnsemble:
    rows = []
    for k, feat, thr, left, right, dleft, gain in SPLITS:
        if feat is None:
            rows.append(dict(round=0, class_id=k, node_id=0, feature=None, threshold=None, default_left=None,
                             left_id=None, right_id=None, leaf_value=left, gain=None, cover=10.0))
            continue
        rows.append(dict(round=0, class_id=k, node_id=0, feature=feat, threshold=thr, default_left=dleft,
                         left_id=1, right_id=2, leaf_value=None, gain=gain, cover=10.0))
        rows.append(dict(round=0, class_id=k, node_id=1, feature=None, threshold=None, default_left=None,
                         left_id=None, right_id=None, leaf_value=left, gain=None, cover=5.0))
        rows.append(dict(round=0, class_id=k, node_id=2, feature=None, threshold=None, default_left=None,
                         left_id=None, right_id=None, leaf_value=right, gain=None, cover=5.0))
    nodes = _normalise_nodes(pd.DataFrame(rows))
    return TreeEnsemble(model_id=model_id, features=list(FEATURES), num_class=5, nodes=nodes,
                        name="fixed", params={"n_estimators": 1, "max_depth": 1, "learning_rate": 0.1,
                                              "subsample": 1.0, "colsample_bytree": 1.0})


def case_rows(spark):
    cols = ", ".join(f"{c} double" for c in FEATURES) + ", expected long"
    rows = []
    for (sugars, fat, sodium), expected in CASES:
        values = {c: 1.0 for c in FEATURES}
        values.update(sugars_100g=sugars, fat_100g=fat, sodium_100g=sodium)
        rows.append(tuple(values[c] for c in FEATURES) + (expected,))
    return spark.createDataFrame(rows, cols)
