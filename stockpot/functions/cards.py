"""Templates and formatting for recipe cards and bot replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    format_string,
    lit,
    size,
    transform,
    when,
)

# User-facing strings.
CARD = "%s\nIngredients: %s\nInstructions: %s"
MISSING_LINE = "\nMissing ingredients: "
MATCH_PREFIX = "Best match: "
NO_MATCH_NOTICE = (
    "Sorry, no recipes found for your criteria. Try different groceries or meal type."
)
NULL_PLACEHOLDER = "None"


def recipe_card(missing: Column | None = None) -> Column:
    """Format the row's ``title``, ``ingredients`` and ``instructions`` as a recipe card.

    Appends a line listing the ``missing`` ingredients, if any.
    """
    quoted = transform("ingredients", lambda item: concat(lit("'"), item, lit("'")))
    list_text = concat(lit("["), array_join(quoted, ", ", NULL_PLACEHOLDER), lit("]"))
    fields = (
        coalesce(col, lit(NULL_PLACEHOLDER))
        for col in ("title", list_text, "instructions")
    )
    card = format_string(CARD, *fields)
    if missing is None:
        return card
    missing_line = concat(lit(MISSING_LINE), array_join(missing, ", "))
    return concat(card, when(size(missing) > 0, missing_line).otherwise(""))


def reply_text(has_match: Column, fallback: str = NO_MATCH_NOTICE) -> Column:
    """Build the bot's reply: the recipe card if ``has_match`` is true, otherwise ``fallback``."""
    return when(has_match, concat(lit(MATCH_PREFIX), recipe_card())).otherwise(fallback)
