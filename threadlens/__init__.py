"""Clustering and analytics for question-and-answer postings, on PySpark."""

from threadlens.config import DEFAULT_LANGUAGES, LanguageAxis, Settings, StopRule
from threadlens.errors import (
    DataQualityError,
    SettingsError,
    SizeLimitError,
    ThreadlensError,
)

__all__ = [
    "DEFAULT_LANGUAGES",
    "DataQualityError",
    "LanguageAxis",
    "Settings",
    "SettingsError",
    "SizeLimitError",
    "StopRule",
    "ThreadlensError",
]
