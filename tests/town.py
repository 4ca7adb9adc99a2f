"""Generate small input tables with known structure and a wide range of edge cases.

All names, reviews and posts are synthetic, and the malformed lines are intentional. Ratings depend on restaurant
quality and user preference, and review text depends on the rating, so the models have a signal to learn.
The data is skewed: one restaurant is rated by every regular user, and one user rates every regular restaurant.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

STOP_WORDS = ["the", "was", "and", "it", "s", "a"]

_PLACES, _USERS = 90, 260
_CITIES = [
    "Port Velmara",
    "port velmara",
    " PORT  Velmara",
    "San José/Norte",
    "L'Anse",
    "Oakby",
    "OAK BY",
]
_DISHES_BY_CUISINE = [
    ["noodles", "broth", "dumplings"],
    ["pizza", "basil", "crust"],
    ["tacos", "salsa", "beans"],
]
_SENTIMENT_WORDS_BY_RATING = {
    1: ["awful", "vile", "rancid"],
    2: ["bland", "soggy", "slow"],
    3: ["okay", "plain", "fair"],
    4: ["tasty", "fresh", "good"],
    5: ["superb", "perfect", "glorious"],
}
_EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "?!",
    "The  WAS",
    "Café 🍜 naïve Kelvin",
    "tab\tand\rreturn  ",
    "long word " * 3000,
]


class _TownGenerator:
    def __init__(self):
        self.random = random.Random(7)
        self.places = [f"b{i:03d}" for i in range(_PLACES)]
        self.users = [f"u{i:03d}" for i in range(_USERS)]
        self.names = {business_id: self._name() for business_id in self.places}
        self._quality = {
            business_id: self.random.uniform(1.6, 4.8) for business_id in self.places
        }
        self._taste = {
            entity_id: self.random.uniform(-1.2, 1.2)
            for entity_id in self.places + self.users
        }

    def _name(self) -> str:
        stem = "".join(
            self.random.choice("bdklmrst") + self.random.choice("aeiou")
            for _ in range(3)
        )
        return f"{stem.title()} {self.random.choice(['Grill', 'Café', 'Noodle House'])}"

    def stars(self, business_id: str, user_id: str) -> int:
        return min(
            5,
            max(
                1,
                round(
                    self._quality[business_id]
                    + self._taste[business_id] * self._taste[user_id]
                ),
            ),
        )

    def text(self, business_id: str, stars: int) -> str:
        first, second, third = self.random.choices(
            _SENTIMENT_WORDS_BY_RATING[stars], k=3
        )
        dish = self.random.choice(
            _DISHES_BY_CUISINE[self.places.index(business_id) % len(_DISHES_BY_CUISINE)]
        )
        return f"The {dish} was {first} and {second} today. It's {third}!"

    def visit(self) -> tuple[str, str, int, str]:
        business_id = self.random.choice(self.places)
        user_id = self.random.choice(self.users)
        return (
            business_id,
            user_id,
            self.stars(business_id, user_id),
            self.text(business_id, self.stars(business_id, user_id)),
        )

    def some_places(self) -> list[str]:
        return self.random.sample(self.places, self.random.randrange(34))

    def day(self) -> datetime:
        return datetime(2024, 1, 1) + timedelta(self.random.randrange(120))

    def slots(self) -> dict[str, int]:
        return {
            f"{self.random.randrange(24)}-{self.random.randrange(7)}": self.random.randrange(
                5
            )
            for _ in range(14)
        }


def _generate_businesses(generator: _TownGenerator) -> list[tuple]:
    def build_row(
        business_id,
        name,
        city="Oakby",
        categories="Restaurants,Bars",
        address="1 Mill Lane\nOakby",
    ):
        return (
            business_id,
            name,
            city,
            "ZZ",
            address,
            "43.5",
            "None",
            Decimal("3.5"),
            10,
            categories,
        )

    return [
        *[
            build_row(
                business_id, generator.names[business_id], _CITIES[i % len(_CITIES)]
            )
            for i, business_id in enumerate(generator.places)
        ],
        *[
            build_row(f"chain{i}", "Pie Stop", address=f"{i % 2} High Street")
            for i in range(4)
        ],
        build_row("typo1", "pie stops", address=None),
        build_row("typo2", "Pie Stops!!"),
        build_row("typo3", "Pie Stops!!!!"),
        build_row("elsewhere", "Pie Stop", "L'Anse"),
        build_row("nameless", None, "Port Velmara"),
        build_row("empty name", ""),
        build_row("wide", "金龙 #1"),
        build_row("no city", "Nowhere Diner", None),
        build_row("blank city", "Nowhere Diner", "  "),
        build_row("pop-up", "Van", "a=b%20", "Pop-Up Restaurants,,Vans,Vans"),
        build_row("island", "Lighthouse"),
        build_row(
            "shop", "Pots and Pans", categories="Restaurant Supplies,restaurants"
        ),
        ("bare", *[None] * 9),
    ]


def _generate_reviews(generator: _TownGenerator) -> list[tuple]:
    rows = []
    for user_id in generator.users:
        for business_id in (
            generator.places
            if user_id == "u000"
            else ["b000", *generator.some_places()]
        ):
            stars = generator.stars(business_id, user_id)
            rows.append(
                (
                    business_id,
                    user_id,
                    Decimal(stars),
                    generator.text(business_id, stars),
                    generator.day(),
                )
            )
    rows += [
        ("b001", f"odd{i}", Decimal(3), text, None)
        for i, text in enumerate(_EDGE_CASE_TEXTS)
    ]
    fractional_stars = ["0.5", "2.9", "3.0", "3.5", "3.6"]
    rows += [
        ("nameless", f"u00{i}", Decimal(stars), "fair", generator.day())
        for i, stars in enumerate(fractional_stars)
    ]
    rows += [
        ("b000", "u001", None, "stars withdrawn", datetime(2019, 1, 1)),
        ("chain0", "starless", None, None, None),
        ("island", "b000", Decimal(5), "lonely lighthouse", generator.day()),
        ("no city", "u002", Decimal(2), "bland", generator.day()),
        ("shop", "u003", Decimal(4), "sturdy pans", generator.day()),
        ("unknown", "u004", Decimal(4), "tasty", generator.day()),
    ]
    return _to_log_rows(generator, rows)


def _generate_tips(generator: _TownGenerator) -> list[tuple]:
    visits = [generator.visit() for _ in range(560)]
    rows = [
        (
            business_id,
            user_id,
            text,
            generator.random.choice([0, 0, 2, None]),
            generator.day(),
        )
        for business_id, user_id, _, text in visits
    ]
    rows += [
        ("b002", f"odd{i}", text, 9, None) for i, text in enumerate(_EDGE_CASE_TEXTS)
    ]
    return _to_log_rows(
        generator,
        [
            *rows,
            ("unknown", "u001", "okay", 0, None),
            ("chain1", "stranger", None, None, None),
        ],
    )


def _generate_posts(generator: _TownGenerator) -> list[tuple]:
    name_transforms = [
        str,
        str,
        str.lower,
        lambda name: name.replace(" ", ""),
        lambda name: f" {name[1:]}\t#dinner",
    ]
    rows = []
    for _ in range(540):
        business_id, user_id, _, text = generator.visit()
        rows.append(
            (
                user_id,
                generator.day(),
                f"{text} #{generator.random.choice(name_transforms)(generator.names[business_id])}",
            )
        )
    edge_case_lines = [
        None,
        "",
        "no tag",
        "#",
        "##",
        "THE  Zebra #Pie Stop",
        "superb#金龙",
        "far#" + "xyzzy " * 15,
    ]
    rows += [
        (user_id, None, line)
        for line in edge_case_lines
        for user_id in (None, "newcomer")
    ]
    return _to_log_rows(generator, rows)


def _generate_requests(generator: _TownGenerator) -> list[tuple]:
    user_ids = ["u000", "u001", "u002", "newcomer", None]
    cities = [*_CITIES, "Atlantis", "", None]
    return _to_log_rows(
        generator,
        [
            (user_id, city, day, generator.day())
            for user_id in user_ids
            for city in cities
            for day in (0, 6, 7, None)
        ],
    )


def _to_log_rows(generator: _TownGenerator, rows: list[tuple]) -> list[tuple]:
    """Assign non-consecutive IDs, add some exact duplicates, and return the rows in random order."""
    rows_with_ids = [(3 * i + 1, *row) for i, row in enumerate(rows)]
    rows_with_duplicates = rows_with_ids + rows_with_ids[::40]
    return generator.random.sample(rows_with_duplicates, len(rows_with_duplicates))


def _generate_checkins(generator: _TownGenerator) -> list[tuple]:
    return [
        *[
            (business_id, str(generator.slots()).replace("{'", "{u'"))
            for business_id in generator.places[:-5]
        ],
        ("nameless", "{u'9-0': 999999999, u'9-0': 999999999, '10-0': 999999999}"),
        ("chain0", "{}"),
        ("chain1", None),
        (
            "chain2",
            "{u'24-1': 2, 'noon': 4, '3-2': None, '09-1': 1, '1-7': 1, '2-2': 1234567890, '5-5': 5}",
        ),
        ("chain3", "{u'8-1': 3, u'9-"),
        ("pop-up", "{'0-0': 0}"),
        ("blank city", "{'1-1': 1}"),
        ("shop", "{'1-1': 1}"),
        ("unknown", "{'1-1': 1}"),
    ]


def record(record_type: str, **fields) -> str:
    """Serialise a record as one JSON line of a dump file."""
    return json.dumps({"type": record_type, **fields})


def _generate_dump_lines(generator: _TownGenerator) -> list[tuple]:
    lines = []
    for i in range(80):
        business_id, user_id, stars, text = generator.visit()
        key_fields = {
            "business_id": business_id,
            "user_id": user_id if i % 2 else f"new{i % 14}",
        }
        lines.append(
            record("review", **key_fields, stars=stars, text=text, date="2025-01-15")
        )
        if i % 4 == 0:
            lines.append(
                record(
                    "tip",
                    **key_fields,
                    text=f" \t{text}\nmore \n",
                    likes=2.9,
                    date="2025-02-01",
                )
            )
            lines.append(
                record(
                    "checkin", business_id=business_id, checkin_info=generator.slots()
                )
            )
    lines += [
        record(
            "business",
            business_id="b001",
            name="Moved",
            city="Oakby",
            categories=["Restaurants"],
            latitude=43,
        ),
        record(
            "business",
            business_id="pop-up",
            city="Newtown",
            categories=["Restaurants"],
            longitude="-80.50",
        ),
        record(
            "business",
            business_id="b002",
            name="Closed",
            categories=[],
            stars="4.25",
            review_count="n/a",
        ),
        record(
            "business",
            business_id="opened",
            name="Café Neuf",
            city="L'Anse",
            categories=["Bars", "Restaurants"],
        ),
        record(
            "checkin",
            business_id="opened",
            checkin_info={"9-0": 4, "24-0": 1, "8-1": -1, "7-1": "2", "6-1": 1.5},
        ),
        record("checkin", business_id="b003", checkin_info={}),
        record("checkin", business_id="b004"),
        record(
            "review",
            business_id="b000",
            user_id="u002",
            stars="2.95",
            text="one\nword\r",
            date="2025-02-30",
        ),
        record(
            "review",
            business_id="b000",
            user_id="u003",
            stars=None,
            date="2025-1-5",
            votes={"type": "tip"},
        ),
        record("review", business_id="island", user_id="b000", stars=1, text="awful"),
        record("review", business_id="b000", user_id=""),
        record("tip", business_id=7, user_id="u001"),
        record("opinión", año=2025),
        '{"type": "business", "business_id": "7", "name": "味亭", "city": "Sèvres"}',
        record("Review", business_id="b000", user_id="u004"),
        record(
            "user",
            user_id="u001",
            name="Kim",
            average_stars=3.456,
            member_since="2015-08",
            fans="3",
        ),
        record("user", user_id="new0", member_since="2015-13"),
        record("tip", business_id="b000", user_id="escaped").replace(
            "tip", "t\\" + "u0069p"
        ),
        *[
            None,
            "",
            " \t",
            "[1]",
            "7",
            "{}",
            '{"type": 5}',
            lines[0][:-9],
            lines[0] + " trailing",
            lines[0],
        ],
    ]
    files = [f"week{week}_part{part}.json" for week in range(2) for part in range(5)]
    return [
        (10 * i, generator.random.choice(files), line) for i, line in enumerate(lines)
    ]


def generate_town_tables() -> dict[str, list[tuple]]:
    """Return deterministic rows for every input table, keyed by table name."""
    generator = _TownGenerator()
    return {
        "businesses": _generate_businesses(generator),
        "reviews": _generate_reviews(generator),
        "tips": _generate_tips(generator),
        "checkins": _generate_checkins(generator),
        "reviewers": [
            (user_id, "Sam", 1, Decimal("3.25"), None, 2)
            for user_id in [*generator.users[:-9], "silent"]
        ],
        "dump_lines": _generate_dump_lines(generator),
        "posts": _generate_posts(generator),
        "visit_requests": _generate_requests(generator),
        "stop_words": [(word,) for word in STOP_WORDS],
    }
