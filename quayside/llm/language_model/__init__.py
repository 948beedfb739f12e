"""An n-gram language model with interpolated modified Kneser-Ney smoothing.

Spark counts the n-grams of the whole corpus and writes them to a shared directory as sorted hash
arrays. Workers memory-map these arrays, so scoring needs no shuffle. Smoothing follows Chen and
Goodman (1998).
"""

from quayside.llm.language_model.counting import train_language_model
from quayside.llm.language_model.model import LanguageModel
from quayside.llm.language_model.scoring import score_texts

__all__ = ["LanguageModel", "score_texts", "train_language_model"]
