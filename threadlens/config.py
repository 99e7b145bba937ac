"""Configuration for a clustering run."""

from dataclasses import dataclass

from threadlens.errors import SettingsError

# The default language vocabulary. A language's position here is its index on the x axis.
DEFAULT_LANGUAGES = (
    "JavaScript",
    "Java",
    "PHP",
    "Python",
    "C#",
    "C++",
    "Ruby",
    "CSS",
    "Objective-C",
    "Perl",
    "Scala",
    "Haskell",
    "MATLAB",
    "Clojure",
    "Groovy",
)

DEFAULT_SEED = 42

# At or above this spread, clusters rarely span languages, so each language needs its own
# initial centres.
MIN_STRATIFIED_SPREAD = 500


@dataclass(frozen=True)
class LanguageAxis:
    """The x axis of the feature space, where language index ``i`` maps to ``i * spread``."""

    languages: tuple[str, ...] = DEFAULT_LANGUAGES
    spread: int = 50_000

    def __post_init__(self) -> None:
        if self.spread <= 0:
            raise SettingsError(f"spread must be positive, got {self.spread}")
        if not self.languages or len(set(self.languages)) < len(self.languages):
            raise SettingsError("languages must be a non-empty list without repeats")


@dataclass(frozen=True)
class StopRule:
    """Stopping criteria for a fit.

    Fitting stops when the sum of squared centre shifts in an iteration is below ``eta``, or after
    ``max_iter`` iterations.
    """

    eta: float = 20.0
    max_iter: int = 120


@dataclass(frozen=True)
class Settings:
    """Parameters that, together with the input data, determine the result of a clustering run."""

    axis: LanguageAxis = LanguageAxis()
    k: int = 45
    stop: StopRule = StopRule()
    seed: int = DEFAULT_SEED

    @property
    def stratified(self) -> bool:
        """Whether initial centres are sampled per language rather than from all points."""
        return self.axis.spread >= MIN_STRATIFIED_SPREAD

    def centres_per_language(self) -> int:
        """Return ``k`` divided by the number of languages.

        Only runs that sample their own initial centres require ``k`` to divide evenly.
        """
        num_languages = len(self.axis.languages)
        if self.k <= 0 or self.k % num_languages:
            raise SettingsError(
                f"k must be a positive multiple of {num_languages} languages, got {self.k}"
            )
        return self.k // num_languages
