"""Text scoring with a class-based bigram model (Brown et al., Computational Linguistics, 1992).

    P(word | previous word) = P(class of word | class of previous word) * P(word | class of word)

Classes are learned by exchange clustering (Kneser and Ney, 1993), distributed as in Uszkoreit and
Brants (ACL 2008). Clustering operates on units: each frequent word is its own unit, and other words
are bucketed by suffix, which also gives out-of-vocabulary words a class. Every training word is
counted, with no frequency cutoff; those counts stay in a table and are joined, not broadcast.
"""

from vidalens.llm.class_lm.model import train_language_model
from vidalens.llm.class_lm.scoring import score_texts

__all__ = ["score_texts", "train_language_model"]
