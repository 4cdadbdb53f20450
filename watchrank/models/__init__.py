"""Factor models as tables, their scoring, persistence and trainers.

A model is two tables keyed by the original ids, ``(id, bias, factors)``
for subscribers and for programs, plus a global mean and its parameters.
Ids are never remapped to 32-bit positions for scoring, so subscriber ids
above 2**32 work unchanged; ids without a row score with zero factors.
"""

from watchrank.models.factors import FactorModel, fixture_model, load_model, save_model, score_pairs

__all__ = ["FactorModel", "fixture_model", "load_model", "save_model", "score_pairs"]
