"""Map ingredient spelling variants to a canonical name.

Each spelling is normalized to a *form* by stripping accents and amounts. Each form is then linked
to at most one other form in the data: the same form without its leading qualifier, its singular, or
a much more frequent form one typo away. Each connected component is treated as one ingredient.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    avg,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    get,
    isnotnull,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    transform,
    translate,
    when,
    zeroifnull,
)

from stockpot.functions.names import name_set
from stockpot.operators.edit_distance import join_by_edit_distance
from stockpot.operators.graphs import connected_components
from stockpot.operators.rows import join_skewed, top_k_per_group, union_all
from stockpot.scratch import materialize, materialize_table

# Units of measure, in singular form.
UNITS = (
    "bunch can clove cup dash g gram handful kg l lb ml ounce oz pinch pound slice sprig "
    "tablespoon tbsp teaspoon tsp"
).split()

# Words that describe storage or preparation rather than the ingredient itself. Additional
# qualifiers are learned from the data.
QUALIFIERS = (
    "aged baby boneless candied canned chopped coarse cooked crushed cured diced dried flaked "
    "fresh frozen grated ground homemade large lean low-fat melted mild minced organic peeled "
    "pickled plain raw ripe roasted salted sliced small smoked soaked sprouted stewed tinned "
    "toasted torn unsalted whipped whole wholegrain wild young"
).split()

# Thresholds for learning a non-ingredient word as a qualifier: the number of more frequent
# ingredients it must prefix, and the fraction of ingredients co-occurring with the prefixed names
# that must also co-occur with the unprefixed ones.
MIN_QUALIFIED = 5
MIN_CONTEXT_OVERLAP = 0.5

# Minimum frequency ratio of correct form to typo: for typos in recipes, short typos, and all others.
RECIPE_TYPO_RARITY = 50
SHORT_TYPO_RARITY = 10
TYPO_RARITY = 2

# Up to this length, a single substitution often gives a different food (beef, beer, beet).
SHORT_WORD_LENGTH = 4

_NUMBER = r"\p{N}[\p{N}.,/⁄-]*+(?: \p{N}[\p{N}/⁄]*+)?"
_UNIT = rf"(?:{'|'.join(UNITS)})(?:e?s)?\.?"
_AMOUNT = rf"^(?:{_NUMBER}(?: ?{_UNIT})?|an? {_UNIT}) (?:of )?(?=\S)"

# Maps each precomposed lowercase Latin, Greek or Cyrillic letter to its unaccented base letter.
_UNACCENTED_LETTERS = {
    letter: parts[0]
    for letter in map(chr, range(0xC0, 0x500))
    if letter.islower() and len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def name_groups(documents: DataFrame, checks: DataFrame) -> DataFrame:
    """Map every ``spelling`` in recipes or pantries to the canonical ``name`` of its group.

    The canonical name is the group's most frequent spelling, preferring those no rule applies to.
    ``rule`` records why the spelling was mapped, and ``recipe_uses`` and ``pantry_uses`` count the
    documents and checks that contain it.
    """
    occurrences = documents.select(explode(name_set("ingredients")), lit(True)).union(
        checks.select(explode(name_set("have")), lit(False))
    )
    spellings = materialize(
        occurrences.toDF("spelling", "in_recipe")
        .groupBy("spelling")
        .agg(
            count_if("in_recipe").alias("recipe_uses"),
            count_if(~col("in_recipe")).alias("pantry_uses"),
        )
        .withColumn("uses", col("recipe_uses") + col("pantry_uses"))
        .withColumn("bare", _strip_accents(col("spelling")))
        .withColumn("form", _normalize_spelling(col("spelling")))
    )
    forms = materialize_table(
        spellings.groupBy("form").agg(
            F.sum("uses").alias("uses"),
            F.max(col("recipe_uses") > 0).alias("in_recipes"),
        )
    )
    recipe_forms = documents.select(
        transform(name_set("ingredients"), _normalize_spelling).alias("forms")
    )
    candidates = union_all(
        [
            _qualifier_links(forms, recipe_forms),
            _plural_links(forms),
            _typo_links(forms),
        ]
    )
    links = materialize(
        top_k_per_group(candidates, ["form"], ["rule", desc("known_uses"), "known"], 1)
    )
    components = connected_components(links.selectExpr("form AS a", "known AS b"))

    grouped = materialize(
        spellings.join(components.withColumnRenamed("node", "form"), "form", "left")
        .join(links.select("form", "rule"), "form", "left")
        .withColumn("component", coalesce("component", "form"))
        .withColumn("rule", expr("IF(bare != form, 'amount', rule)"))
    )
    preference_order = [isnotnull("rule"), desc("uses"), "spelling"]
    representatives = top_k_per_group(grouped, ["component"], preference_order, 1)
    canonical_names = representatives.selectExpr("component", "spelling AS name")
    rule = expr("IF(spelling = name, 'same', coalesce(rule, 'accent'))").alias("rule")
    mapping = join_skewed(grouped, canonical_names, "component")
    return mapping.select("spelling", "name", rule, "recipe_uses", "pantry_uses")


def with_group_names(
    df: DataFrame, key: str, items_column: str, groups: DataFrame
) -> DataFrame:
    """Replace each array in ``items_column`` with its distinct names from :func:`name_groups`.

    Spellings missing from ``groups`` are left unchanged.
    """
    canonicalized = (
        df.select(key, explode(name_set(items_column)).alias("spelling"))
        .join(groups, "spelling", "left")
        .groupBy(key)
        .agg(sort_array(collect_set(coalesce("name", "spelling"))).alias(items_column))
    )
    return df.drop(items_column).join(canonicalized, key, "left")


def _normalize_spelling(spelling: Column) -> Column:
    return regexp_replace(_strip_accents(spelling), _AMOUNT, "")


def _strip_accents(text: Column) -> Column:
    translated = translate(
        text,
        "".join(_UNACCENTED_LETTERS) + "’",
        "".join(_UNACCENTED_LETTERS.values()) + "'",
    )
    return regexp_replace(
        regexp_replace(translated, "[\u0300-\u036f]", ""), r"(?U)\s+", " "
    )


def _as_known_forms(forms: DataFrame) -> DataFrame:
    return forms.selectExpr("form AS known", "uses AS known_uses")


def _links(pairs: DataFrame, rule: str) -> DataFrame:
    return pairs.select("form", "known", "known_uses", lit(rule).alias("rule"))


def _qualifier_links(forms: DataFrame, recipe_forms: DataFrame) -> DataFrame:
    parts = split("form", " ", 2)
    remainder = explode(_with_singulars(get(parts, 1))).alias("known")
    split_forms = forms.select("form", "uses", parts[0].alias("word"), remainder)
    prefixed = materialize_table(split_forms.join(_as_known_forms(forms), "known"))
    is_predefined = col("word").isin(QUALIFIERS)
    frequent_prefixes = (
        prefixed.where(~is_predefined & (col("known_uses") > col("uses")))
        .groupBy("word")
        .count()
        .where(col("count") >= MIN_QUALIFIED)
        .join(forms.where("in_recipes").selectExpr("form AS word"), "word", "left_anti")
    )
    learned = _words_with_similar_context(
        prefixed.join(frequent_prefixes, "word", "left_semi"), recipe_forms
    )
    qualified = prefixed.where(is_predefined).unionByName(
        prefixed.join(learned, "word", "left_semi")
    )
    return _links(qualified, "qualifier")


def _words_with_similar_context(
    prefixed: DataFrame, recipe_forms: DataFrame
) -> DataFrame:
    """Return each ``word`` whose forms mostly co-occur with the same ingredients as ``known``."""
    prefixed = materialize_table(prefixed)
    relevant_forms = prefixed.select(explode(array("form", "known")).alias("form"))
    cooccurrences = materialize(
        recipe_forms.select("forms", explode("forms").alias("form"))
        .join(relevant_forms, "form", "left_semi")
        .select(
            "form", explode(array_except("forms", array("form"))).alias("companion")
        )
        .distinct()
    )
    known_cooccurrences = cooccurrences.selectExpr(
        "form AS known", "companion", "1 AS shared"
    )
    return (
        prefixed.join(cooccurrences, "form")
        .join(known_cooccurrences, ["known", "companion"], "left")
        .groupBy("word")
        .agg(avg(zeroifnull("shared")).alias("share"))
        .where(col("share") >= MIN_CONTEXT_OVERLAP)
    )


def _with_singulars(form: Column) -> Column:
    """Return an array of the form and its candidate singulars."""
    suffix_rules = {"s$": "", "(?<=[osxz]|ch|sh)es$": "", "ies$": "y", "ves$": "f"}
    singulars = (
        regexp_replace(form, pattern, replacement)
        for pattern, replacement in suffix_rules.items()
    )
    return array_distinct(array(form, *singulars))


def _plural_links(forms: DataFrame) -> DataFrame:
    """Link plurals to singulars, or the reverse if recipes use only the plural (e.g. oats)."""
    candidates = forms.select(
        "*", explode(_with_singulars(col("form"))).alias("singular")
    )
    singulars = forms.toDF("singular", "singular_uses", "singular_in_recipes")
    pairs = candidates.where("singular != form").join(singulars, "singular")
    to_singular = "struct(form, singular, singular_uses)"
    to_plural = "struct(singular AS form, form AS singular, uses AS singular_uses)"
    links = pairs.where("in_recipes OR singular_in_recipes").selectExpr(
        f"inline(array(IF(singular_in_recipes, {to_singular}, {to_plural})))"
    )
    return _links(links.toDF("form", "known", "known_uses"), "plural")


def _typo_links(forms: DataFrame) -> DataFrame:
    """Link likely typos to more frequent forms used in recipes.

    A typo is one insertion, deletion or transposition, or one substitution unless the word is short.
    """
    words = forms.where("length(form) >= 3").selectExpr(
        "form AS word", "uses", "in_recipes", "2 AS max_distance"
    )
    sorted_chars = [sort_array(split(name, "")) for name in ("word", "known")]
    distance = col("distance")
    is_short = length("word") <= SHORT_WORD_LENGTH
    is_single_edit = (distance == 1) & ~(is_short & (length("word") == length("known")))
    min_ratio = when(col("in_recipes"), RECIPE_TYPO_RARITY).when(
        is_short, SHORT_TYPO_RARITY
    )
    typos = (
        join_by_edit_distance(words, _as_known_forms(forms.where("in_recipes")))
        .where(
            is_single_edit | ((distance == 2) & (sorted_chars[0] == sorted_chars[1]))
        )
        .where(col("known_uses") >= col("uses") * min_ratio.otherwise(TYPO_RARITY))
    )
    return _links(typos.withColumnRenamed("word", "form"), "typo")
