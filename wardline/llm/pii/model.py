"""Gradient-boosted trees with calibrated thresholds, serialized as JSON and compiled to Spark SQL."""

import json
from importlib.resources import files
from pathlib import Path
from typing import NamedTuple

from wardline.functions import sql
from wardline.llm.expressions import bind, struct_of
from wardline.llm.pii.candidates import FEATURES

# Either a leaf value or a split [feature, threshold, left, right], where values <= threshold go left.
Tree = float | list


class SpanModel(NamedTuple):
    """Classifier that scores a candidate span as ``sigmoid(slope * margin + intercept)``.

    The margin is the sum of the tree outputs. A candidate is redacted if its probability is at least the threshold
    for its kind.
    """

    trees: list[Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    @classmethod
    def load(cls, path: str | None = None) -> "SpanModel":
        """Load a saved model, defaulting to the one trained on the built-in examples."""
        model_file = Path(path) if path else files(__package__) / "default_model.json"
        return cls(**json.loads(model_file.read_text(encoding="utf-8")))

    def save(self, path: str) -> None:
        """Write the model as JSON, one tree per line."""
        trees_json = ",\n".join(f"  {json.dumps(tree)}" for tree in self.trees)
        params_json = json.dumps(
            {name: value for name, value in self._asdict().items() if name != "trees"},
            indent=1,
        )
        Path(path).write_text(
            f'{params_json[:-2]},\n "trees": [\n{trees_json}\n ]\n}}\n',
            encoding="utf-8",
        )

    def margin(self) -> str:
        """Build SQL that sums the tree outputs for the ``features`` struct."""
        return " + ".join(map(_tree_to_sql, self.trees))

    def probability(self) -> str:
        """Build SQL for a candidate's calibrated probability."""
        logit = f"{sql.literal(self.slope)} * ({self.margin()}) + {sql.literal(self.intercept)}"
        return bind(f"1 / (1 + exp(-({logit})))", features=feature_struct())


def feature_struct() -> str:
    """Build a SQL struct of all of a candidate's ``FEATURES``, cast to double."""
    return struct_of(**{name: f"double({expr})" for name, expr in FEATURES.items()})


def _tree_to_sql(tree: Tree) -> str:
    if not isinstance(tree, list):
        return f"{tree!r}D"
    feature, threshold, left, right = tree
    return f"if(features.{sql.name(feature)} <= {threshold!r}D, {_tree_to_sql(left)}, {_tree_to_sql(right)})"
