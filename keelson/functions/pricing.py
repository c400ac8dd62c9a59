"""Enrolment type and fee rules of the vessel detail."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.config import RATE_CARD


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rate_card_map(card: Mapping[str, int] = RATE_CARD) -> Column:
    """The rate card as a literal map column (folded into the plan once)."""
    pairs = []
    for key, fee in card.items():
        pairs += [F.lit(key), F.lit(fee).cast("long")]
    return F.create_map(*pairs)


def enrol_type(status: Column | str, transfer: Column | str, role: Column | str,
               sers_sister: Column | str | None = None) -> Column:
    """Enrol type: a non-empty status wins, then the transfer flag, then the role.

    A status of ' ' counts as non-empty.  With ``sers_sister`` given, a 'Y'
    sister flag yields 'sers_sister' before the role falls through.
    """
    s = _col(status)
    rule = F.when(s.isNotNull() & (s != ""), s).when(_col(transfer) == "Y", F.lit("transfer"))
    if sers_sister is not None:
        rule = rule.when(_col(sers_sister) == "Y", F.lit("sers_sister"))
    return rule.otherwise(_col(role))


def enrol_fee(enrol_type_col: Column | str, ship_type: Column | str,
              card: Mapping[str, int] = RATE_CARD) -> Column:
    """Card rate of the enrol type, else of the ship type, else 0.

    Keys match exactly (case and spaces matter); a rate of 0 is a hit.
    """
    m = rate_card_map(card)
    return F.coalesce(
        F.try_element_at(m, _col(enrol_type_col)),
        F.try_element_at(m, _col(ship_type)),
        F.lit(0).cast("long"),
    )


def is_priced(c: Column | str, card: Mapping[str, int] = RATE_CARD) -> Column:
    """Whether the value is exactly a rate-card key."""
    return _col(c).isin(list(card))
