"""Three-level property taxonomy derived from the free-text property type.

Each level is an ordered list of (keywords, label) rules plus a default.
A keyword matches as a case-insensitive substring with no word boundaries,
the first matching rule wins, and NULL text takes the default. The rules are
plain data so a caller can pass better ones; the defaults below are the
project's published rules, kept exactly as they are (including their known
quirks, e.g. "rv" also matching inside "serviced").
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[tuple[str, ...], str]

# Level 1, how much of the property is let: keywords -> label, default "Other".
PROPERTY_CATEGORY_RULES: list[Rule] = [
    (("entire",), "Entire Property"),
    (("private room",), "Private Room"),
    (("shared room",), "Shared Room"),
    (("room in",), "Hotel/Hostel Room"),
]
PROPERTY_CATEGORY_DEFAULT = "Other"

# Level 2, kind of business: keywords -> label, default "Other".
ACCOMMODATION_TYPE_RULES: list[Rule] = [
    (("hotel", "hostel", "aparthotel"), "Commercial"),
    (("home", "house", "apartment", "condo", "villa", "cabin", "cottage", "loft"), "Residential"),
    (("boat", "treehouse", "cave", "dome", "tiny", "camper", "rv"), "Unique/Alternative"),
]
ACCOMMODATION_TYPE_DEFAULT = "Other"

# Level 3, kind of building: keywords -> label, default "Standard".
PROPERTY_SUBTYPE_RULES: list[Rule] = [
    (("condo",), "Condo/Apartment"),
    (("house", "home"), "House"),
    (("villa", "mansion"), "Luxury"),
    (("hotel",), "Hotel"),
    (("hostel",), "Hostel"),
    (("boat", "houseboat"), "Watercraft"),
    (("treehouse", "cave", "dome", "tiny"), "Unique"),
]
PROPERTY_SUBTYPE_DEFAULT = "Standard"


def label_by_rules(c: str | Column, rules: Sequence[Rule], default: str) -> Column:
    """CASE WHEN chain: first rule with a keyword inside the text wins."""
    text = F.lower(F.col(c) if isinstance(c, str) else c)
    expr = None
    for keywords, label in rules:
        pattern = "|".join(re.escape(k.lower()) for k in keywords)
        cond = text.rlike(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    # NULL text makes every rlike NULL, which falls through to the default.
    return expr.otherwise(F.lit(default))


def property_category(c: str | Column = "property_type") -> Column:
    return label_by_rules(c, PROPERTY_CATEGORY_RULES, PROPERTY_CATEGORY_DEFAULT)


def accommodation_type(c: str | Column = "property_type") -> Column:
    return label_by_rules(c, ACCOMMODATION_TYPE_RULES, ACCOMMODATION_TYPE_DEFAULT)


def property_subtype(c: str | Column = "property_type") -> Column:
    return label_by_rules(c, PROPERTY_SUBTYPE_RULES, PROPERTY_SUBTYPE_DEFAULT)
