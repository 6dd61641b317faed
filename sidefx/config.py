"""Default parameters of the rate build and of the web answers."""

from __future__ import annotations

from dataclasses import dataclass

# Effects left out of the list that users may rank for a condition.
EXCLUDED_EFFECTS = ("DRUG INEFFECTIVE", "COMPLETED SUICIDE", "DRUG INTERACTION", "DEPRESSION")

# The effect whose share measures how often a drug did not work.
INEFFECTIVE_EFFECT = "DRUG INEFFECTIVE"

# Indication labels containing this word carry no usable reason.
UNKNOWN_MARK = "UNKNOWN"


@dataclass(frozen=True)
class RateConfig:
    """Cuts applied when building effect rates.

    top_n: how many of the most frequent known indications are kept.
    support_above: a (indication, drug) pair needs strictly more mentions than this.
    drugs_below: a cohort report names fewer canonical drugs than this.
    min_prob: rates under this share are dropped; the bound itself stays.
    denominator: 'indication' counts exposed reports within the indication,
        'drug' counts every cohort report naming the drug.
    """

    top_n: int = 39
    support_above: int = 300
    drugs_below: int = 4
    min_prob: float = 0.02
    denominator: str = "indication"


@dataclass(frozen=True)
class ServeConfig:
    """Sizes of the lists returned to users."""

    effect_choices: int = 15
    best_k: int = 4
    profile_k: int = 5


DEFAULT_RATES = RateConfig()
DEFAULT_SERVE = ServeConfig()
