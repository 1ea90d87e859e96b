"""Toxicity detection using a convolutional text classifier with per-language thresholds.

The architecture follows Kim, "Convolutional neural networks for sentence classification" (EMNLP
2014): filters of several widths are applied to hashed word embeddings, followed by global max
pooling. A single insult therefore has the same effect regardless of text length.
"""

from vidalens.llm.toxicity.classifier import drop_toxic, score_toxicity, train_toxicity

__all__ = ["drop_toxic", "score_toxicity", "train_toxicity"]
