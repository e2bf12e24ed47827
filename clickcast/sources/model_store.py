"""Model folders: the whole fitted pipeline (cleaning, codes, vector, classifier) in one place."""

from __future__ import annotations

from pyspark.ml import PipelineModel


def save_model(model: PipelineModel, path: str) -> str:
    """Save ``model`` to ``path``, replacing an earlier folder there. A model loaded from a folder reads
    its category codes from it, so it can't replace that same folder."""
    if any((getattr(s, "saved_in", None) or "").startswith(path.rstrip("/") + "/") for s in model.stages):
        raise ValueError(f"the model was loaded from {path}; save it to another folder")
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a folder written by :func:`save_model`; codes and classifier come back together."""
    return PipelineModel.load(path)
