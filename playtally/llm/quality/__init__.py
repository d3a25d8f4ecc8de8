"""A weakly supervised quality classifier, trained on heuristic votes instead of labelled texts."""

from playtally.llm.quality.classifier import QualityClassifier, train_quality_classifier

__all__ = ["QualityClassifier", "train_quality_classifier"]
