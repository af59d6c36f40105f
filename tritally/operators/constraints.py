"""Table constraints as row-level checks, so that a bad row is set aside instead of failing its batch."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def any_null(*columns: str) -> Column:
    """Whether a NOT NULL constraint on the columns is broken."""
    return F.expr(" OR ".join(f"{name} IS NULL" for name in columns))


def any_exceeds_length(limits: Mapping[str, int]) -> Column:
    """Whether a column has more characters than its limit."""
    return F.expr(
        " OR ".join(f"char_length({name}) > {limit}" for name, limit in limits.items())
    )


def not_in_allowed(column: str, allowed: Collection[str]) -> Column:
    """Whether a non-null value lies outside an enumeration."""
    return ~F.col(column).isin(*allowed)


def check_constraints(rows: DataFrame, breaches: Mapping[str, Column]) -> DataFrame:
    """Add `violations`: the names of the breaches that hold, joined by commas in order; null if none."""
    found = F.concat_ws(
        ",", *(F.when(breach, name) for name, breach in breaches.items())
    )
    return rows.withColumn("violations", F.nullif(found, F.lit("")))


def length_violation_name(column: str) -> str:
    """What the violation of a column's length is called."""
    return f"{column}_too_long"


def null_violation_name(column: str) -> str:
    """What a null in a required column is called."""
    return f"{column}_missing"


@dataclass(frozen=True)
class Constraints:
    """The keys and limits of a relational table. Lengths are in Unicode characters, and a text in a key needs one.

    With `generated_id` the primary key is one number, which the database gives to rows that come without.
    """

    primary_key: tuple[str, ...] = ()
    generated_id: bool = False
    unique_key: tuple[str, ...] = ()
    index: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    lengths: Mapping[str, int] = field(default_factory=dict)
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    def breaches(self, columns: Collection[str]) -> dict[str, Column]:
        """The ways in which a single row with these columns can be refused, for `check_constraints`."""
        return {
            **{
                length_violation_name(name): any_exceeds_length({name: n})
                for name, n in self.lengths.items()
                if name in columns
            },
            **{
                null_violation_name(name): any_null(name)
                for name in (*self.primary_key, *self.required)
                if name in columns
            },
            **{
                f"{name}_unknown": not_in_allowed(name, known)
                for name, known in self.allowed.items()
                if name in columns
            },
        }

    def renamed(self, rename: Callable[[str], str]) -> Constraints:
        """The same constraints on columns with other names."""
        lists = {
            name: tuple(map(rename, names))
            for name, names in vars(self).items()
            if isinstance(names, tuple)
        }
        lengths, allowed = (
            {rename(name): own for name, own in by.items()}
            for by in (self.lengths, self.allowed)
        )
        return Constraints(
            generated_id=self.generated_id, lengths=lengths, allowed=allowed, **lists
        )


class ViolationCounter:
    """Counts checked rows while they are being written, so that a report of them costs no further job."""

    def __init__(self, violations: Iterable[str]):
        self._violations = list(violations)
        self._observation = Observation()

    def watch(self, checked: DataFrame) -> DataFrame:
        """The same rows. The first action on them is counted; it may filter them, but must not shuffle them first."""
        totals = F.expr("count_if(violations IS NULL) AS accepted"), F.expr(
            "count(violations) AS refused"
        )
        each = (
            F.expr(f"count_if(find_in_set('{name}', violations) > 0) AS `{name}`")
            for name in self._violations
        )
        return checked.observe(self._observation, *totals, *each)

    def counts(self) -> dict[str, int]:
        """The rows `accepted` and `refused`, and those with each violation. Waits for the action to end."""
        return dict(self._observation.get)
