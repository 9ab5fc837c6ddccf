"""Multi-step jobs: medallion layers, gold metrics, features, models, text scoring."""

from clicklake.plans import features, gold, layers, models, text

__all__ = ["features", "gold", "layers", "models", "text"]
