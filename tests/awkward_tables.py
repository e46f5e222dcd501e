"""Small source tables with a high rate of edge cases and data quality issues.

Only the keys are reliable. Any other value may be null, zero, negative or missing from its
dimension table. Rows are duplicated, and values are drawn from short lists so that ties and exact
boundary values are common. All data is synthetic, including the malformed names.
"""

from datetime import date, datetime, time, timedelta
from itertools import cycle
from random import Random

LAST_DAY = date(2025, 12, 31)

SKUS = [f"S{number:02d}" for number in range(24)]
VENDORS = [f"V{number:02d}" for number in range(12)]
WAREHOUSES = [f"W{number}" for number in range(6)]
LEAD_TIMES = [9, 30, 4, 16, 25, 0, -1, None]
EDGE_CASE_NAMES = [
    "Plain",
    "",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "back\\slash",
    "Größe 大",
]


class _RandomDataGenerator(Random):
    def maybe(self, *values):
        """Return one of the values at random, or occasionally None."""
        return None if self.random() < 0.08 else self.choice(values)

    def some_id(self, known_ids):
        """Return the first ID a third of the time, otherwise any known, orphan or null ID."""
        return (
            known_ids[0]
            if self.random() < 1 / 3
            else self.maybe(*known_ids, known_ids[1].lower(), "")
        )

    def moment(self, days_ago):
        hour = self.choice([0, 0, 9, 23])
        return self.maybe(datetime.combine(LAST_DAY - timedelta(days_ago), time(hour)))

    def age(self):
        boundaries = [0, 6, 7, 13, 14, 29, 30, 89, 90, 364, 365]
        return self.choice(boundaries + self.sample(range(420), len(boundaries)))

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def _generate_vendor_attributes(rng, lead_time):
    return (
        rng.maybe(*EDGE_CASE_NAMES),
        rng.maybe("US", "us", "US ", "DE"),
        lead_time,
        rng.maybe(0.0, -1.0, 1.5, 3.0),
        rng.maybe(30, 60),
        rng.maybe(0.0, -0.01, 0.01, 0.02, 0.5),
        rng.moment(900),
    )


def _generate_sku_attributes(rng):
    return (
        rng.maybe(*EDGE_CASE_NAMES),
        rng.maybe("Tools", "tools", "Food", ""),
        rng.maybe("Small", "Large"),
        rng.maybe(0.0, -2.0, 0.05, 0.1, 0.25, 0.5, 1.0, 4.0, 12.25, 30.0, 900.0),
        rng.maybe(0.0, 3.0, 20.0),
        rng.maybe(0.01, 0.02),
    )


def _generate_extracts(rng, ids, generate_attributes):
    """Generate dimension snapshots with late or missing keys and single-attribute changes."""
    extract_times = [
        rng.moment(age) or datetime(2025, 1, 1)
        for age in (400, 365, 200, 90, 89, 30, 7)
    ]
    rows = {}
    for key in ids:
        values = list(generate_attributes())
        for extracted_at in sorted(
            rng.sample(extract_times, rng.randint(1, len(extract_times)))
        ):
            changed_index = rng.randrange(len(values))
            values[changed_index] = generate_attributes()[changed_index]
            rows[key, extracted_at] = (key, extracted_at, *values)
    return rng.with_copies(list(rows.values()))


def _generate_demand(rng, pairs):
    rows = []
    for pair in pairs:
        min_age = rng.choice([0, 0, 0, 0, 0, 29, 30, 90, 91])
        span = rng.choice([1, 2, 59, 60, 130, 394, 395, 420])
        units = rng.choice(
            [[0], [3], [-2, 1], [0, 0, 0, 40], *[range(-1, 9)] * 3, range(20, 60)]
        )
        ages = {
            min_age,
            min_age + span - 1,
            *rng.choices(range(min_age, min_age + span), k=2 * span),
        }
        for age in [*sorted(ages), min_age, min_age, min_age]:
            rows.append((LAST_DAY - timedelta(age), *pair, rng.maybe(*units)))
    return rng.with_copies(rows)


def _generate_inventory_snapshots(rng, pairs):
    rows = [
        (
            LAST_DAY - timedelta(age),
            *pair,
            rng.maybe(-3, 0, 0, 21, 42, 90, 540, 5000),
            rng.maybe(-1, 0, 5, 30),
            rng.maybe(0, 10),
        )
        for pair in pairs
        for age in sorted(
            {rng.choice([rng.age(), -40]) for _ in range(rng.choice([1, 4, 30]))}
        )
    ]
    return rng.with_copies(rows)


def _generate_order(rng, number):
    return (
        f"O{number}",
        rng.moment(rng.age()),
        rng.some_id(SKUS),
        rng.some_id(WAREHOUSES),
        rng.maybe("retail", " Retail"),
        rng.maybe(-1, 0, 5, 10, 10),
        rng.maybe(-2, 0, 5, 10, 10),
    )


def _generate_shipment(rng, number):
    age = rng.age()
    return (
        f"H{number}",
        rng.some_id([f"O{order}" for order in range(420)]),
        rng.some_id(SKUS),
        rng.some_id(WAREHOUSES),
        rng.moment(age - 2),
        rng.moment(age),
        rng.moment(age - rng.randint(-1, 3)),
        rng.maybe(-5, 0, 5, 10, 10),
    )


def _generate_purchase_order(rng, number):
    age = rng.age()
    lead_time = rng.choice([-1, 0, 4, 9, 40])
    return (
        f"P{number}",
        rng.moment(age),
        rng.some_id(VENDORS[:-2]),
        rng.some_id(SKUS),
        rng.some_id(WAREHOUSES),
        rng.maybe(0, 10, 100),
        rng.moment(age - lead_time),
        rng.moment(age - lead_time - rng.choice([-2, 0, 0, 1, 7, 70])),
        rng.maybe(0.0, 2.5),
    )


def _generate_forecasts(rng, pairs):
    """Generate three overlapping forecast runs whose IDs do not sort chronologically."""
    rows = [
        (
            LAST_DAY - timedelta(age),
            *pair,
            rng.maybe(-1.0, 3.0, 7.5),
            rng.maybe(0.0),
            3.0,
            run_id,
        )
        for run_id, min_age in (("c" * 12, 20), ("a" * 12, -5), ("b" * 12, -25))
        for pair in rng.sample(pairs, len(pairs) // 2)
        for age in range(min_age, min_age + 35)
    ]
    placeholder = (
        date(2024, 1, 1),
        "__placeholder__",
        "__placeholder__",
        0.0,
        0.0,
        0.0,
        "0" * 12,
    )
    return [*rows, placeholder]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    pairs = rng.sample(
        [(s, w) for s in [*SKUS, "retired"] for w in [*WAREHOUSES, "W99"]], 90
    )

    def generate_abc_class():
        return rng.maybe("A", "A", "B", "B", "C", "C", "a", "D")

    return {
        "dim_skus": [
            (
                sku,
                *_generate_sku_attributes(rng),
                rng.maybe(0, 14, 60, 360),
                rng.maybe(True, False),
                generate_abc_class(),
                rng.maybe(*VENDORS, "retired"),
            )
            for sku in SKUS
        ],
        "dim_vendors": [
            (v, *_generate_vendor_attributes(rng, days))
            for v, days in zip(VENDORS, cycle(LEAD_TIMES))
        ],
        "dim_warehouses": [
            (
                warehouse_id,
                rng.maybe(*EDGE_CASE_NAMES),
                region,
                capacity,
                rng.maybe(48.1),
                rng.maybe(11.6),
            )
            for warehouse_id, region, capacity in zip(
                [*WAREHOUSES, "idle"],
                ["North", "North", "north", None, "South", "West", "North"],
                [5000, 3000, 90_000, 400, 0, None, 100],
            )
        ],
        "vendor_extracts": _generate_extracts(
            rng,
            VENDORS,
            lambda: _generate_vendor_attributes(rng, rng.choice(LEAD_TIMES)),
        ),
        "sku_extracts": _generate_extracts(
            rng, SKUS, lambda: (*_generate_sku_attributes(rng), generate_abc_class())
        ),
        "stockout_cost_overrides": [
            *zip(SKUS, [None, 0.0, -1.0, 0.001, 80.0, 500.0]),
            ("retired", 40.0),
        ],
        "fact_demand_daily": _generate_demand(rng, pairs[8:]),
        "fact_inventory_snapshot": _generate_inventory_snapshots(rng, pairs[:-8]),
        "fact_orders": [_generate_order(rng, number) for number in range(400)],
        "fact_shipments": [_generate_shipment(rng, number) for number in range(500)],
        "fact_purchase_orders": [
            _generate_purchase_order(rng, number) for number in range(400)
        ],
        "planner_forecasts": _generate_forecasts(rng, pairs),
    }
