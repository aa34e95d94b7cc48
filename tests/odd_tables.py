"""Small input tables covering ties, hot keys and edge cases.

All data is synthetic, including the chat messages and the corrupted text.
"""

from __future__ import annotations

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from stockpot.sources.tables import SCHEMAS
from tests.support import create_arrow_table, make_timestamp, make_message_row

COMMON_INGREDIENTS = [
    "salt",
    "egg",
    "olive oil",
    "flour",
    "milk",
    "sesame oil",
    "fig",
    "rice",
    "leek",
    "ham",
]
EDGE_CASE_INGREDIENTS = [
    None,
    "",
    " ",
    " Egg\t",
    "\u00a0SALT\u3000",
    "eggs",
    "egg egg",
    "2 cups olive oil",
    "oil olive",
    "İncir",
    "ΟΔΟΣ",
    "jalapeño",
    "jalapen\u0303o",
    "baker's yeast",
    "🍋",
    "floru",
    "mlik",
    "\x1fham",
    "worcestershiresauce",
    "worcestershiresauces",
    "donaudampfschiffsuppe",
]
TITLES = [
    "Lunch",
    "Quick Lunch",
    "lunch LUNCH box",
    "Dinner Rolls",
    "Fig Pie",
    "",
    "!!",
    None,
]
INSTRUCTIONS = ['Mix.\r\nBake "20 minutes", 100%s.', "<p>1.5 h</p>", "", None]
LABELLED_MEALS = ["lunch", "snack", "Lunch", None]
BATCH_IDS = ["feed_1", "007", "a/b c=%20", "rescan", "2025-03-02"]
HOT_USER_ID = 9_007_199_254_740_993

EDGE_CASE_MESSAGE_VALUES = [
    None,
    b"",
    b" ",
    b"null",
    b"12",
    b"not json",
    b"{}",
    b'[{"id":12}]',
    b'{"id":13,"title":',
    b'{"id":null}',
    b'{"ID":11}',
    b'{"id":"4"}',
    b'{"id":5.0}',
    b'{"id":true}',
    b'{"id":2147483648}',
    b'{"id":-2147483648}',
    b'{"id":0,"ingredients":[]}',
    b'{"id":8,"ingredients":"egg","instructions":"x"}',
    b'{"id":10,"title":42}',
    b'{"id":9,"ingredients":[{"name": "egg"},2,null]}',
    b"{'id':14,'title':'Plain'}",
    b' \n{"id":15} junk',
    b'{"id":16,"title":"Caf\xe9 pie"}',
    b'{"source":{"id":3}}',
]

EDGE_CASE_RESPONSE_BODIES = [
    None,
    "",
    "<html>",
    '{"recipes":[]}',
    '{"recipes":null}',
    '{"recipes":0}',
    '[{"id":1}]',
    '{"recipes":{"id":1}}',
    '{"Recipes":[{"id":1}]}',
    '{"recipes":[{"id":1}]} junk',
    '{"recipes":[{"id":1}]}]',
    "{'recipes':[{'id':1}]}",
    '{"recipes":[{"id":1},{"id":',
    '{"recipes":[null,3,"text","{\\"id\\":1}",[{"id":1}],{},{"id":5.0},{"id":"6","":null}]}',
    '{"recipes":[{"id":1,"items":[{"name":"fig"},{"name":3},"egg",null,{"name":" fig"}]}]}',
    '{"recipes":[{"id":1,"items":[{"grams":3}],"rating":"4.5","tags":"[1]","hot":true}]}',
]

CHAT_TEXTS = [
    "/start",
    "/START now",
    "/start@bot",
    "/cancel",
    "/help",
    "/started",
    " /start",
    "/",
    "",
    None,
]


def build(seed: int = 11) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)

    def random_ingredients(max_common: int) -> list | None:
        sampled = rng.sample(
            COMMON_INGREDIENTS[: rng.randint(max_common, len(COMMON_INGREDIENTS))],
            rng.randint(0, max_common),
        )
        if rng.random() < 0.06:
            return None
        return sampled + rng.sample(EDGE_CASE_INGREDIENTS, rng.choice([0, 0, 1, 2]))

    def random_timestamp():
        seconds = rng.choice([0, 0, 600, 600.5, 1800, 3600, 3601, 86_399])
        return make_timestamp(seconds, days=rng.choice([-1, 0, 6, 7, 22]))

    def random_recipe() -> dict:
        return {
            "id": 1 if rng.random() < 0.33 else rng.randint(-3, 110),
            "title": rng.choice(TITLES),
            "ingredients": random_ingredients(6),
            "instructions": rng.choice(INSTRUCTIONS),
        }

    def random_user_id() -> int:
        return rng.choice([HOT_USER_ID, HOT_USER_ID, 1, 2, 3, 4])

    def random_groceries() -> str | None:
        ingredients = random_ingredients(8)
        return (
            ingredients
            and ",".join(item or "" for item in ingredients)
            or rng.choice([None, "", ","])
        )

    recipes = [random_recipe() for _ in range(150)]
    documents = [
        (
            f"recipes:{i % 3}:{i}",
            *rng.choice(recipes).values(),
            rng.choice(BATCH_IDS),
            random_timestamp(),
        )
        for i in range(260)
    ]
    payloads = [
        *EDGE_CASE_MESSAGE_VALUES,
        *(json.dumps(random_recipe()).encode() for _ in range(70)),
    ]
    rng.shuffle(payloads)
    offsets = sorted(rng.sample(range(220, 420), len(payloads)))
    messages = [
        make_message_row(offset, payload, random_timestamp(), partition=offset % 3)
        for offset, payload in zip(offsets, payloads)
    ]
    messages += [
        *rng.sample(messages, 15),
        make_message_row(4, b'{"id":1}', topic="recipes_staging"),
    ]
    bodies = [
        *EDGE_CASE_RESPONSE_BODIES,
        *(
            json.dumps({"recipes": [random_recipe(), random_recipe()]})
            for _ in range(20)
        ),
    ]
    statuses = [200] * len(EDGE_CASE_RESPONSE_BODIES) + rng.choices(
        [200, 200, 399, 400, None], k=20
    )

    def batch_to_jsonl(batch_id: str) -> str:
        records = [
            dict(zip(recipes[0], row[1:5])) for row in documents if row[5] == batch_id
        ]
        return "\n".join(
            json.dumps({k: v for k, v in record.items() if v is not None})
            for record in records
        )

    def random_chat_text() -> str | None:
        return rng.choice(
            [
                "/start",
                rng.choice(CHAT_TEXTS),
                random_groceries(),
                random_groceries(),
                "lunch",
            ]
        )

    chat_messages = [
        (
            i,
            rng.choice([random_user_id()] * 9 + [None]),
            random_timestamp(),
            random_chat_text(),
        )
        for i in range(400)
    ]
    doc_keys = [row[0] for row in documents]

    def random_doc_key() -> str | None:
        return rng.choice([doc_keys[0], None, "gone", *rng.sample(doc_keys, 5)])

    return {
        "recipe_docs": documents,
        "topic_messages": messages,
        "api_responses": [
            (i, random_timestamp(), *response)
            for i, response in enumerate(zip(statuses, bodies))
        ],
        "default_recipes": [
            (5, 0, "Toast", ["bread", None], None),
            (2, None, "No id", None, "x"),
        ],
        "lake_objects": [
            (
                "recipes_batch_feed_1.json",
                random_timestamp(),
                batch_to_jsonl("feed_1") + "\n",
            ),
            (
                "recipes_batch_007.json",
                random_timestamp(),
                batch_to_jsonl("007")[9:] + '\n\u00a0\n{"id":1}\r\n{}',
            ),
            ("recipes_batch_rescan.json", make_timestamp(days=40), ""),
            ("stray.json.json", random_timestamp(), '{"id":3}\n{"id":3}'),
        ],
        "chat_messages": chat_messages + rng.sample(chat_messages, 30),
        "search_requests": [
            (
                i,
                random_user_id(),
                random_timestamp(),
                (
                    random_groceries()
                    if i
                    else "worcestershiersauce, donaudampfshifsuppe, slt, sa, flourrr"
                ),
                rng.choice(
                    ["lunch", "LUNCH ", "dinner", "lunch or dinner", "snack", "", None]
                ),
                rng.choice(
                    ["15", " 30\n", "0031", "9999", "10000", "３０", "soon", None]
                ),
                rng.choice(["none", "Vegan ", "no oil", "all", "keto", None]),
            )
            for i in range(70)
        ],
        "pantry_checks": [
            (
                i,
                random_user_id(),
                random_timestamp(),
                random_doc_key(),
                random_ingredients(5),
            )
            for i in range(150)
        ],
        "recipe_labels": [
            (
                doc_key,
                rng.choice(LABELLED_MEALS),
                rng.choice([-5, 15, 31, 90, None]),
                i % 4 == 0,
            )
            for i, doc_key in enumerate([*rng.sample(doc_keys, 200), "gone"])
        ],
        "diet_rules": [
            ("vegan", "egg"),
            ("vegan", "egg"),
            (" VEGAN", "Ham "),
            ("no oil", "oil"),
            ("all", "fig"),
        ],
        "cook_swaps": [
            (
                i,
                random_user_id(),
                random_timestamp(),
                None,
                *rng.choices(2 * COMMON_INGREDIENTS + EDGE_CASE_INGREDIENTS[:6], k=2),
                accepted,
            )
            for i, accepted in enumerate(rng.choices([True, True, False, None], k=500))
        ],
    }


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to ``output_dir`` as Parquet. Any missing from ``tables`` are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
