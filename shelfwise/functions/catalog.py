"""Column expressions for the catalog's nested columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    btrim,
    flatten,
    forall,
    get,
    lit,
    map_keys,
    map_values,
    replace,
    substring_index,
    transform,
    try_element_at,
)

from shelfwise.functions.text import null_if_empty

ALSO_VIEWED = "also_viewed"

# Characters that ``top_category_from_text`` strips from both ends of a category, in this order.
CATEGORY_STRIP_CHARS = ("[", "]", "'", '"')


def top_category(categories: Column | str = "categories") -> Column:
    """Return the first name in the first category path, or null if it is missing or empty."""
    return null_if_empty(get(get(categories, 0), 0))


def top_category_from_text(raw_categories: Column) -> Column:
    """Extract the top-level category from an unparsed field, matching the legacy audits.

    Names are truncated at the first ``', '`` and escapes are not decoded. Prefer ``top_category``.
    """
    name = substring_index(raw_categories, ", ", 1)
    for char in CATEGORY_STRIP_CHARS:
        name = btrim(name, lit(char))
    return replace(name, lit("\\"), lit(""))


def category_path_prefixes(categories: Column | str = "categories") -> Column:
    """Return the distinct prefixes of all category paths, truncating each before its first null or empty level."""

    def valid_prefixes(path: Column) -> Column:
        prefixes = transform(path, lambda _, index: F.slice(path, 1, index + 1))
        return F.filter(
            prefixes, lambda prefix: forall(prefix, lambda name: name != "")
        )

    return array_distinct(flatten(transform(array_compact(categories), valid_prefixes)))


def best_sales_category(sales_rank: Column | str = "sales_rank") -> Column:
    """Return the first key of the sales rank map, or null if it is missing or empty."""
    return null_if_empty(get(map_keys(sales_rank), 0))


def best_sales_rank(sales_rank: Column | str = "sales_rank") -> Column:
    """Return the first sales rank in the map. This is the supplier's primary rank, not necessarily the minimum."""
    return get(map_values(sales_rank), 0)


def related_ids(relation: str, related: Column | str = "related") -> Column:
    """Return the product ids for one relation type, or null if it is missing."""
    return try_element_at(related, lit(relation))


def all_related_ids(related: Column | str = "related") -> Column:
    """Flatten the product ids of all relation types into one array."""
    return flatten(array_compact(map_values(related)))
