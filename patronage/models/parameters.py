"""Model parameters, regularisation penalties, and forecast horizon and discount settings."""

import math
from collections.abc import Mapping
from dataclasses import astuple, dataclass, fields
from typing import ClassVar, NamedTuple, Self

from patronage.errors import ModelParameterError

WEEKS_PER_MONTH = 4.345


@dataclass(frozen=True)
class Model:
    """Base class for a set of model parameters, all of which must be finite and positive."""

    name: ClassVar[str]
    default_penalty: ClassVar[float]

    def __post_init__(self):
        for name, value in zip(self.names(), self.values()):
            if value is None or not 0 < value < math.inf:
                raise ModelParameterError(
                    f"The {self.name} parameter {name} must be a number above 0, not {value}."
                )

    @classmethod
    def names(cls) -> tuple[str, ...]:
        return tuple(field.name for field in fields(cls))

    @classmethod
    def schema(cls) -> str:
        return ", ".join(f"{name} double" for name in cls.names())

    @classmethod
    def from_mapping(cls, values: Mapping[str, float | None]) -> Self:
        """Build the model from a mapping of parameter values, ignoring any extra keys."""
        return cls(*(values.get(name) for name in cls.names()))

    def values(self) -> tuple[float, ...]:
        return astuple(self)


@dataclass(frozen=True)
class PurchaseModel(Model):
    """BG/NBD: weekly purchase rates follow Gamma(r, alpha), and the dropout probability after a
    purchase follows Beta(a, b)."""

    name = "bgnbd"
    default_penalty = 0.001

    r: float
    alpha: float
    a: float
    b: float


@dataclass(frozen=True)
class SpendModel(Model):
    """Gamma-Gamma: a customer's order values have shape p and a rate that follows Gamma(q, v)."""

    name = "gamma_gamma"
    default_penalty = 0.01

    p: float
    q: float
    v: float


class ValueModels(NamedTuple):
    """The purchase and spend models used to predict customer lifetime value."""

    purchases: PurchaseModel
    spend: SpendModel


@dataclass(frozen=True)
class Penalties:
    """L2 regularisation strength for each model."""

    purchases: float = PurchaseModel.default_penalty
    spend: float = SpendModel.default_penalty

    def __post_init__(self):
        if not all(0 <= penalty < math.inf for penalty in astuple(self)):
            raise ValueError("A penalty must be a finite number of 0 or more.")

    def of(self, kind: type[Model]) -> float:
        return self.purchases if kind is PurchaseModel else self.spend


@dataclass(frozen=True)
class Horizon:
    """The forecast horizon in months and the monthly discount rate."""

    months: int = 3
    discount_rate: float = 0.01

    def __post_init__(self):
        if self.months < 1 or not 0 <= self.discount_rate < math.inf:
            raise ValueError(
                "A horizon needs at least one month and a finite discount rate of 0 or more."
            )

    def weights(self) -> dict[float, float]:
        """Return the discount weight for cumulative purchases at each month end, keyed by week.

        The weighted sum equals the sum of discounted monthly increments, but avoids subtracting
        cumulative forecasts.
        """
        discounts = [
            (1 + self.discount_rate) ** -month for month in range(1, self.months + 1)
        ] + [0]
        return {
            (i + 1) * WEEKS_PER_MONTH: discounts[i] - discounts[i + 1]
            for i in range(self.months)
        }


# Estimates for a music retailer from the original papers, used as defaults when no model is fitted.
PUBLISHED_MODELS = ValueModels(
    PurchaseModel(r=0.243, alpha=4.414, a=0.793, b=2.426),
    SpendModel(p=6.25, q=3.74, v=15.44),
)
