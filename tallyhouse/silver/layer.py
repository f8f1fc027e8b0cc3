"""The six silver tables of a profile, derived from any bronze layer."""

from functools import cache

from pyspark.sql import DataFrame

from tallyhouse.profiles import Profile
from tallyhouse.silver import light, materialized, repairing
from tallyhouse.sources import feeds
from tallyhouse.sources.tables import Tables

_RULES_BY_PROFILE = {
    Profile.REPAIRING: repairing,
    Profile.MATERIALIZED: materialized,
    Profile.LIGHT: light,
}


def build_silver_tables(bronze: Tables, profile: Profile) -> Tables:
    """Return a lazy lookup of cleaned tables by feed name. Nothing is persisted."""
    rules = _RULES_BY_PROFILE[profile]
    cleaners = {
        feeds.CUSTOMERS: rules.customers,
        feeds.PRODUCTS: rules.products,
        feeds.SALES: rules.sales,
        feeds.DEMOGRAPHICS: rules.demographics,
        feeds.LOCATIONS: rules.locations,
        feeds.CATEGORIES: rules.categories,
    }

    @cache
    def get_silver_table(feed: str) -> DataFrame:
        return cleaners[feed](bronze(feed))

    return get_silver_table
