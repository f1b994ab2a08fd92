"""Queries and rules for the mirror, a relational copy of the provider feeds with full version history."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, array_join, col, length, lit, lower

from plumbline.functions.logic import (
    ColumnOrName,
    is_null_or_not_in,
    all_matching_labels,
    any_of,
    is_not_true,
    first_matching_label,
    is_true,
)
from plumbline.functions.records import array_length
from plumbline.functions.text import (
    blank_to_null,
    first_non_empty,
    non_empty,
    null_to_blank,
)
from plumbline.functions.times import in_window
from plumbline.listings.keys import LISTING_KEY, filter_keyed_rows
from plumbline.listings.market import MIN_PRICE, STATE
from plumbline.listings.providers import join_provider_settings
from plumbline.operators.ranking import latest_per_key

VERSION_ORDER = ["mls_update_date", "last_update_date"]

# A listing must have been updated after this cutoff to be eligible.
EARLIEST_UPDATE = datetime(2017, 1, 1, tzinfo=UTC)

# Allowed processing latency before a change is considered lost.
SETTLING_TIME = timedelta(hours=5)

# Placeholder values for a missing street number.
BLANK_STREET_NUMBERS = ("", " ", "0")

# Lowercase names of the operator's own office, whose listings are excluded from the checks.
IN_HOUSE_OFFICES = ("inhouse", "inhouse, inc.")

# The only valid city name containing a digit, and substrings that indicate a placeholder city.
NUMBERED_CITY = "29 palms"
PLACEHOLDER_CITIES = ("out of area", "outside area", "other")


def get_latest_mirror(mirror: DataFrame) -> DataFrame:
    """Return each listing's latest version, adding ``photo_count``, ``has_attributes`` and ``has_remarks``."""
    versions = filter_keyed_rows(mirror, "property_id").withColumns(
        {
            "photo_count": array_length("photos"),
            "has_attributes": col("attributes").isNotNull(),
            "has_remarks": col("attributes.additional_remarks").isNotNull(),
        }
    )
    return latest_per_key(versions, LISTING_KEY, VERSION_ORDER)


def subtype_or_type() -> Column:
    """Return the property subtype, falling back to the property type if it is null or empty."""
    return first_non_empty("property_sub_type", "property_type")


def base_eligibility_rules() -> dict[str, Column]:
    """Return the ordered eligibility rules common to all providers. As in SQL, a null result fails."""
    return {
        "date": in_window("mls_update_date", EARLIEST_UPDATE),
        "address": non_empty("display_address"),
        "street_number": ~col("street_number").isin(*BLANK_STREET_NUMBERS),
        "price": col("listing_price") >= MIN_PRICE,
        "state": col("state") == STATE,
        "office": ~lower("office_name").isin(*IN_HOUSE_OFFICES),
        "lease": is_null_or_not_in("is_residential_lease", "Y"),
    }


def provider_eligibility_rules() -> dict[str, Column]:
    """Return the ordered eligibility rules that depend on the provider's catalogue settings."""
    property_type = lower(subtype_or_type())
    has_rooms = (col("total_bedrooms") > 0) | (col("total_bathrooms") > 0)
    is_excluded = array_contains("excluded_origins", lower("originatingsystemname"))
    is_single_home = array_contains("single_types", property_type) & has_rooms
    return {
        "type": array_contains("multi_types", property_type) | is_single_home,
        "origin": (array_length("excluded_origins") == 0) | ~is_excluded,
    }


EXTRA_RULE_KINDS = ("agent", "type", "subtype", "exact_type")


@dataclass(frozen=True)
class ExtraRule:
    """A provider-specific eligibility rule. Values are matched literally, and a null input always fails.

    - ``agent``: the lowercased agent id must not contain any of the values.
    - ``type`` and ``subtype``: the lowercased column must be one of the values.
    - ``exact_type``: :func:`subtype_or_type` must be one of the values (case-sensitive).
    """

    provider: str
    kind: str
    values: Sequence[str]

    def __post_init__(self) -> None:
        if self.kind not in EXTRA_RULE_KINDS or isinstance(self.values, str):
            raise ValueError(
                f"a rule needs a kind among {', '.join(EXTRA_RULE_KINDS)} and a list of values"
            )

    def is_broken(self) -> Column:
        """Return whether a mirror row belongs to this provider and violates the rule."""
        if self.kind == "agent":
            agent_id = lower("listing_agent_id")
            is_satisfied = ~any_of(
                [agent_id.isNull(), *map(agent_id.contains, self.values)]
            )
        else:
            type_columns = {
                "type": lower("property_type"),
                "subtype": lower("property_sub_type"),
            }
            is_satisfied = type_columns.get(self.kind, subtype_or_type()).isin(
                list(self.values)
            )
        return (col("provider") == self.provider) & is_not_true(is_satisfied)


def find_extra_rule_violations(rules: Sequence[ExtraRule]) -> Column:
    """Return a row's violated rule kinds, comma-separated in :data:`EXTRA_RULE_KINDS` order, or null if none."""
    violations = {
        kind: any_of(
            [lit(False), *(rule.is_broken() for rule in rules if rule.kind == kind)]
        )
        for kind in EXTRA_RULE_KINDS
    }
    return blank_to_null(array_join(all_matching_labels(violations), ","))


def evaluate_eligibility(mirror: DataFrame, providers: DataFrame) -> DataFrame:
    """Return :func:`get_latest_mirror` rows with the results of the eligibility rules.

    ``failed_rule`` names the first failing rule. The catalogue has two versions of each provider's
    on-market statuses, so each flag has two versions: ``on_market_v1`` and ``on_market_v2`` check
    only the status, while ``eligible_v1`` and ``eligible_v2`` also require every rule to pass.
    """
    setting_columns = [
        "single_types",
        "multi_types",
        "excluded_origins",
        "statuses_v1",
        "statuses_v2",
    ]
    rules = base_eligibility_rules() | provider_eligibility_rules()
    flags = {}
    for version in ("v1", "v2"):
        on_market = is_true(
            array_contains(f"statuses_{version}", col("listing_status"))
        )
        flags[f"on_market_{version}"] = on_market
        flags[f"eligible_{version}"] = on_market & col("failed_rule").isNull()
    return get_latest_mirror(
        join_provider_settings(
            filter_keyed_rows(mirror, "property_id"), providers, *setting_columns
        )
        .withColumn(
            "failed_rule",
            first_matching_label(
                {name: is_not_true(rule) for name, rule in rules.items()}
            ),
        )
        .withColumns(flags)
        .drop(*setting_columns)
    )


def get_eligible_listings(
    mirror: DataFrame, providers: DataFrame, version: str
) -> DataFrame:
    """Return the listings that the application should serve under status list ``v1`` or ``v2``."""
    return evaluate_eligibility(mirror, providers).filter(col(f"eligible_{version}"))


def get_settled_listings(
    mirror: DataFrame,
    providers: DataFrame,
    end: datetime,
    start: datetime | None = None,
) -> DataFrame:
    """Return eligible listings with attributes, last updated between ``start`` and ``end`` (both exclusive)."""
    return get_eligible_listings(mirror, providers, "v1").filter(
        col("has_attributes") & in_window("mls_update_date", start, end)
    )


def classify_city_name(city: ColumnOrName) -> Column:
    """Classify a city name as too_short, has_digit, placeholder or ok."""
    city = null_to_blank(city)
    city_lower = lower(city)
    return first_matching_label(
        {
            "too_short": length(city) <= 3,
            "has_digit": city.rlike("[0-9]") & (city_lower != NUMBERED_CITY),
            "placeholder": any_of(
                city_lower.contains(placeholder) for placeholder in PLACEHOLDER_CITIES
            ),
        },
        "ok",
    )
