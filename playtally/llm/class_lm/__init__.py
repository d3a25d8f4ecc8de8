"""A class-based bigram language model for scoring text fluency."""

from playtally.llm.class_lm.model import ClassModel, train_class_model

__all__ = ["ClassModel", "train_class_model"]
