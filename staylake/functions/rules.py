"""Named row predicates shared by the bronze gates, the silver rules, quarantine and checks.

Each gate or rule is a list of (reason, failing-condition) pairs. A row passes when
no condition is true; a NULL condition counts as not failing, so every condition
is written to be true exactly when the row must be rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylake.schemas import VALID_STATUSES


def _null(name: str) -> tuple[str, Column]:
    return f"null:{name}", F.col(name).isNull()


def booking_gate() -> list[tuple[str, Column]]:
    """Bronze booking gate: ids present, price present and positive."""
    return [
        _null("booking_id"),
        _null("user_id"),
        _null("hotel_id"),
        _null("price"),
        ("price_not_positive", F.col("price") <= 0),
    ]


def event_gate() -> list[tuple[str, Column]]:
    """Bronze event gate: id, type and time present; the type's value is not checked."""
    return [_null("booking_id"), _null("event_type"), _null("event_ts")]


def hotel_gate() -> list[tuple[str, Column]]:
    """Bronze hotel gate: id and city present, rating present and within 1 to 5."""
    return [
        _null("hotel_id"),
        _null("city"),
        _null("star_rating"),
        ("rating_out_of_range", ~F.col("star_rating").between(1, 5)),
    ]


def silver_rules(status: str = "status", updated_at: str = "updated_at") -> list[tuple[str, Column]]:
    """Silver business rules, applied after each booking is reduced to its newest state."""
    price = F.col("price")
    created, updated = F.col("created_at"), F.col(updated_at)
    return [
        ("created_after_update", created.isNull() | updated.isNull() | (created > updated)),
        ("price_not_positive", price.isNull() | (price <= 0)),
        ("unknown_status", F.col(status).isNull() | ~F.col(status).isin(*VALID_STATUSES)),
    ]


def passes(rules: list[tuple[str, Column]]) -> Column:
    """True when no rule fails; never NULL."""
    bad = F.lit(False)
    for _, cond in rules:
        bad = bad | F.coalesce(cond, F.lit(False))
    return ~bad


def reasons(rules: list[tuple[str, Column]]) -> Column:
    """Sorted array of the names of the rules a row fails."""
    tagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    return F.array_sort(F.array_compact(F.array(*tagged)))
