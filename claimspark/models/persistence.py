"""Save fitted models to a job's output and load them back."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.ml.classification import DecisionTreeClassificationModel

from claimspark.models.bayes import BernoulliBayesModel, GaussianBayesModel
from claimspark.models.decision_tree import TreeModel
from claimspark.models.logistic import LogisticModel
from claimspark.models.stacking import MetaModel
from claimspark.models.training import Model
from claimspark.models.trees.ensemble import EnsembleModel
from claimspark.models.voting import SoftVoteModel, Stack
from claimspark.sources.outputs import Output

PersistableModel = Model | MetaModel | Stack

# Models with only a few numeric parameters, stored entirely in the manifest.
_SIMPLE_MODEL_TYPES = (
    GaussianBayesModel,
    BernoulliBayesModel,
    LogisticModel,
    MetaModel,
)
# Models whose fields all map names to other models.
_COMPOSITE_MODEL_TYPES = (SoftVoteModel, Stack)
_MODEL_TYPES_BY_NAME = {
    cls.__name__: cls
    for cls in (*_SIMPLE_MODEL_TYPES, *_COMPOSITE_MODEL_TYPES, TreeModel, EnsembleModel)
}


def save_model(model: PersistableModel, output: Output, name: str = "model") -> None:
    """Save a model and all its components under ``name``."""
    if isinstance(model, TreeModel):
        model.fitted.save(output.path(f"{name}/mllib"))
        state = {"features": model.features}
    elif isinstance(model, EnsembleModel):
        output.write(f"{name}/nodes", model.nodes)
        state = {"features": model.features, "is_boosted": model.is_boosted}
    elif isinstance(model, _COMPOSITE_MODEL_TYPES):
        state = {
            field: _save_parts(members, output, name)
            for field, members in vars(model).items()
        }
    else:
        state = asdict(model)
    output.write_json(
        f"{name}/manifest", {"kind": type(model).__name__, "state": state}
    )


def load_model(output: Output, name: str = "model") -> PersistableModel:
    """Load the model that `save_model` saved under ``name``."""
    manifest = output.read_json(f"{name}/manifest")
    model_type, state = _MODEL_TYPES_BY_NAME[manifest["kind"]], manifest["state"]
    if model_type is TreeModel:
        state["fitted"] = DecisionTreeClassificationModel.load(
            output.path(f"{name}/mllib")
        )
    elif model_type is EnsembleModel:
        state["nodes"] = output.read(f"{name}/nodes")
    elif model_type in _COMPOSITE_MODEL_TYPES:
        state = {
            field: {key: load_model(output, f"{name}/members/{key}") for key in keys}
            for field, keys in state.items()
        }
    return model_type(**state)


def _save_parts(
    members: Mapping[str, PersistableModel], output: Output, name: str
) -> list[str]:
    for key, member in members.items():
        save_model(member, output, f"{name}/members/{key}")
    return list(members)
