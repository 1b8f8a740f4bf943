"""User-configurable options for a site selection run."""

import math
from dataclasses import dataclass

from wattsite.errors import InvalidOptionsError
from wattsite.market import DEFAULT_HUB, FEATURES

MODEL_NAMES = ("ridge", "elasticnet")


@dataclass(frozen=True)
class SelectionOptions:
    """Site selection options, validated on construction.

    Attributes:
        hub: The reference point against which basis is measured.
        model_name: ``ridge`` or ``elasticnet``.
        reg_alpha: Regularization strength.
        l1_ratio: Fraction of the elastic-net penalty assigned to the L1 term.
        risk_alpha: Weight of the downside risk penalty on a point's attractiveness.
        corr_lambda: Weight of the portfolio penalty for correlation between two sites.
        top_m: Number of top-ranked points to consider as portfolio candidates.
        hurdle: Monthly revenue threshold below which a month is a loss. Defaults to the 25th percentile
            of monthly revenue across all points.
        features: The features that the model may use.
        strict: Fail the run on an invalid timestamp, an unusable response or a point with a missing feature,
            instead of reporting and skipping it.
        interval_minutes: The reporting interval, if known. Setting it avoids a pass over the prices.
        full_matrix: Publish correlations for all modelled points instead of only the candidates. Output
            size is quadratic in the number of points. Does not affect which sites are selected.
    """

    hub: str = DEFAULT_HUB
    model_name: str = "ridge"
    reg_alpha: float = 1.0
    l1_ratio: float = 0.2
    risk_alpha: float = 1.0
    corr_lambda: float = 0.5
    top_m: int = 150
    hurdle: float | None = None
    features: tuple[str, ...] = FEATURES
    strict: bool = False
    interval_minutes: int | None = None
    full_matrix: bool = True

    def __post_init__(self) -> None:
        if self.model_name not in MODEL_NAMES:
            raise InvalidOptionsError(
                f"Unknown model {self.model_name!r}; use one of {MODEL_NAMES}."
            )
        for name in ("reg_alpha", "l1_ratio", "risk_alpha", "corr_lambda", "hurdle"):
            value = getattr(self, name)
            if value is not None and not math.isfinite(value):
                raise InvalidOptionsError(f"{name} must be finite, not {value}.")
        if self.reg_alpha <= 0:
            raise InvalidOptionsError(
                f"reg_alpha must be positive, not {self.reg_alpha}."
            )
        if not 0 <= self.l1_ratio <= 1:
            raise InvalidOptionsError(
                f"l1_ratio must lie from 0 to 1, not {self.l1_ratio}."
            )
        if self.top_m < 0:
            raise InvalidOptionsError(
                f"top_m must not be negative, but is {self.top_m}."
            )
        if not self.features or not set(self.features) <= set(FEATURES):
            raise InvalidOptionsError(f"features must be one or more of {FEATURES}.")
        if self.interval_minutes is not None and self.interval_minutes < 1:
            raise InvalidOptionsError("interval_minutes must be at least 1.")
