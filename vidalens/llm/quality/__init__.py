"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristic rules vote on every document. Expectation-maximisation estimates each rule's
accuracy from how the rules agree (Dawid and Skene, 1979; Ratner et al., NIPS 2016). The posterior
labels then train a linear model on hashed word features, which also scores documents that no rule
covers.
"""

from vidalens.llm.quality.classifier import drop_poor, score_quality, train_quality

__all__ = ["drop_poor", "score_quality", "train_quality"]
