"""Column expressions for parsing user messages sent to the bot."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, lower, nullif, regexp_extract, when

from stockpot.functions.text import strip

# Options offered by the bot. User input is not restricted to these values.
MEAL_TYPES = ("breakfast", "lunch", "dinner", "snack")


def command_name(text: Column | str) -> Column:
    """Extract the lowercase name of the leading slash command, or null if there is none."""
    return nullif(lower(regexp_extract(text, r"^/([A-Za-z0-9_]+)", 1)), lit(""))


def message_kind(text: Column | str) -> Column:
    """Classify a message as ``start``, ``cancel``, ``command``, ``text`` or ``non_text``."""
    command = command_name(text)
    return (
        when(isnull(text), "non_text")
        .when(command.isNull(), "text")
        .when(command.isin("start", "cancel"), command)
        .otherwise("command")
    )


def minutes_limit(prep_time: Column | str) -> Column:
    """Parse the trimmed ``prep_time`` as minutes. Return null unless it is one to four digits."""
    return regexp_extract(strip(prep_time), r"\A[0-9]{1,4}\z", 0).try_cast("int")
