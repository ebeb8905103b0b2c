"""Fraud screening rules and their configuration."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col

from txnrisk.functions.columns import flag

# How long a window waits for late events, and how far event time may be ahead of arrival time.
WATERMARK_DELAY_SECONDS = 900
# Two transactions within this interval should not come from different countries.
COUNTRY_CHANGE_SECONDS = 300


class Rule(NamedTuple):
    """A condition on a window's features, with its flag name and score weight."""

    name: str
    fires: Column
    weight: int


@dataclass(frozen=True)
class RuleSet:
    """Thresholds and weights of the screening rules. A rule fires strictly above its threshold.

    The rules read the columns ``max_amount``, ``distinct_countries`` and ``txn_count``, so they
    apply to any grouping of transactions that has those features. ``extra_rules`` add to the score,
    but their flags are not included in alert messages, which have a fixed schema.
    """

    window_seconds: int = 600
    amount_limit: float = 3000.0
    country_limit: int = 1
    count_limit: int = 5
    value_weight: int = 2
    location_weight: int = 2
    frequency_weight: int = 1
    alert_cutoff: int = 2
    extra_rules: tuple[Rule, ...] = ()

    def rules(
        self,
        amount: str = "max_amount",
        count: str = "txn_count",
        countries: str = "distinct_countries",
    ) -> list[Rule]:
        """Return all rules. The arguments override the columns that the built-in rules read."""
        exceeds_country_limit = col(countries) > self.country_limit
        return [
            Rule("high_value_flag", col(amount) > self.amount_limit, self.value_weight),
            Rule("location_change_flag", exceeds_country_limit, self.location_weight),
            Rule(
                "high_frequency_flag",
                col(count) > self.count_limit,
                self.frequency_weight,
            ),
            *self.extra_rules,
        ]

    def flags(self) -> dict[str, Column]:
        """Return a 0/1 column per rule, keyed by flag name. A null feature yields 0."""
        return {rule.name: flag(rule.fires) for rule in self.rules()}

    def score(self, **columns: str) -> Column:
        """Compute a row's score from its features. ``columns`` are passed to ``rules``."""
        return sum(flag(rule.fires) * rule.weight for rule in self.rules(**columns))

    def score_of_flags(self) -> Column:
        """Compute a row's score from its existing flag columns. Only flags equal to 1 count."""
        return sum(flag(col(rule.name) == 1) * rule.weight for rule in self.rules())

    @property
    def top_score(self) -> int:
        """The score of a window that fires every rule."""
        builtin_score = self.value_weight + self.location_weight + self.frequency_weight
        return builtin_score + sum(rule.weight for rule in self.extra_rules)

    @property
    def only_rises(self) -> bool:
        """True if the score is guaranteed to be monotonic: adding a transaction never lowers it."""
        weights = self.value_weight, self.location_weight, self.frequency_weight
        return min(weights) >= 0 and not self.extra_rules


CURRENT_RULES = RuleSet()
