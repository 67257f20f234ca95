"""Synthetic market data with nulls, malformed values, duplicates, conflicting versions, orphan records and skewed keys."""

import random
from datetime import date, timedelta

from nightledger.plans.entities import CALENDAR, LISTINGS, REVIEWS, Entity
from nightledger.quality.contract import ROOM_TYPES
from tests.builders import make_listing, make_calendar_row, make_review

_DIRTY_VALUES = [
    None,
    "",
    " ",
    "N/A",
    "0",
    "-1",
    "1.0",
    "4,8",
    "2019-02-30",
    "on request",
    "99999999999999999999",
]


def generate_dirty_tables(seed: int = 12) -> dict[Entity, list[dict]]:
    rng = random.Random(seed)

    def generate_skewed_key(num_keys: int) -> int:
        return 2**53 + (1 if rng.random() < 1 / 3 else rng.randrange(num_keys))

    def generate_date(start_date: date, num_days: int) -> date:
        return start_date + timedelta(rng.randrange(num_days))

    def generate_price() -> str:
        return (
            f"${rng.choice([20_000, *[rng.randrange(3_000, 150_000) / 100] * 15]):,.2f}"
        )

    def generate_listing() -> dict:
        return make_listing(
            generate_skewed_key(150),
            generate_price(),
            rng.choice(["North", "North", "north", "South"]),
            host_id=generate_skewed_key(40),
            host_name=rng.choice(["Ona", "Åke"]),
            host_is_superhost=rng.choice("tfT"),
            instant_bookable=rng.choice("tf"),
            room_type=rng.choice(ROOM_TYPES),
            accommodates=rng.randint(1, 6),
            bedrooms=rng.randint(0, 3),
            review_scores_rating=rng.randint(300, 500) / 100,
            amenities=rng.choice(
                ['["Wifi", " wifi ", null]', '["Pool", ""]', '["Cut off', "[]"]
            ),
        )

    def generate_review() -> dict:
        words = rng.choices(["quiet", "garden", "noisy", "street", "the"], k=4)
        return make_review(
            generate_skewed_key(160),
            generate_skewed_key(2_000),
            generate_date(date(2022, 1, 1), 1_400),
            generate_skewed_key(300),
            comments=" ".join(words),
        )

    def generate_calendar_row() -> dict:
        return make_calendar_row(
            generate_skewed_key(160),
            generate_date(date(2025, 9, 15), 25),
            rng.choice("ttf"),
            generate_price(),
            minimum_nights=2,
        )

    def inject_dirty_data(rows: list[dict]) -> list[dict]:
        for row in rows:
            row.update(
                {
                    column: rng.choice(_DIRTY_VALUES)
                    for column in row
                    if rng.random() < 0.03
                }
            )
        return rows + rows[:20]

    return {
        LISTINGS: inject_dirty_data([generate_listing() for _ in range(400)]),
        REVIEWS: inject_dirty_data([generate_review() for _ in range(1_500)]),
        CALENDAR: inject_dirty_data([generate_calendar_row() for _ in range(4_000)]),
    }
