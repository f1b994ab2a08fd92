"""Location, type and time enrichment and version history of synthetic listings, with hand-computed expected rows."""

from datetime import date
from decimal import Decimal

from plumbline.plans import enrichment, history
from tests.helpers import multiset, collect_rows
from tests.world import AS_OF, NOON, fact, mirror_row, open_house, place


def test_house_type_uses_first_matching_type_list(world):
    world.add_catalog()
    world.add(
        "mirror_properties",
        mirror_row("1", property_sub_type="LOT"),
        mirror_row("2", property_sub_type="", property_type="Duplex"),
        mirror_row("3", property_sub_type="Yurt", property_type="House"),
        mirror_row("4", property_sub_type=None, property_type=""),
        mirror_row("5", property_sub_type="multifamily"),
        mirror_row("6", property_sub_type="Duplex", provider="elm"),
    )
    assert collect_rows(
        world.run(enrichment.house_type_classes),
        "house_type",
        "house_class",
        "stage_key",
    ) == multiset(
        ("other", "re", "oak/1/re"),
        ("multifamily", "ri", "oak/2/ri"),
        ("Yurt", "re", "oak/3/re"),
        (None, "re", "oak/4/re"),
        ("multifamily", "ri", "oak/5/ri"),
        ("Duplex", "re", "elm/6/re"),
    )


def test_city_is_classified_as_enabled_disabled_or_unknown(world):
    world.add(
        "places",
        place(1, is_enabled=False, real_city="Off"),
        place(2),
        place(3, real_city="Later"),
        place(4, place_name="Shut", is_enabled=None),
        place(5, place_name="90001", kind="zip"),
    )
    unknown_cities = ["springvale", "Springvale ", "90001", None]
    world.add(
        "mirror_properties",
        *(
            mirror_row(repr(city), city=city)
            for city in ["Springvale", "Shut", *unknown_cities]
        ),
    )
    assert collect_rows(
        world.run(enrichment.city_canonicalization).drop("provider", "listing_id")
    ) == multiset(
        ("Springvale", "enabled", "Springvale", "Lake", "A1"),
        ("Shut", "disabled", None, None, None),
        *((city, "unknown", None, None, None) for city in unknown_cities),
    )


def test_listings_get_the_first_neighborhood_that_strictly_contains_them(world):
    def make_neighborhood(place_id, name, vertices, level=2):
        ring = [{"x": x, "y": y} for x, y in vertices]
        return place(
            place_id, kind="neighborhood", place_name=name, geo_level=level, geom=ring
        )

    square = [(0, 0), (0, 4), (4, 4), (4, 0)]
    world.add(
        "places",
        make_neighborhood(7, "Square", square),
        make_neighborhood(5, "Ell", [(0, 0), (9, 0), (9, 2), (2, 2), (2, 9), (0, 9)]),
        make_neighborhood(1, "County", square, level=1),
        make_neighborhood(2, "Line", square[:2]),
        make_neighborhood(3, "Torn", [*square, (None, 0)]),
    )
    points = {
        "both": (1, 1),
        "notch": (3, 3),
        "edge": (4, 3),
        "corner": (0, 0),
        "outside": (5, 5),
        "nowhere": (1, None),
    }
    world.add(
        "fact_listings",
        *(fact(name, longitude=x, latitude=y) for name, (x, y) in points.items()),
    )
    assert collect_rows(
        world.run(enrichment.neighborhood_assignment).drop("provider")
    ) == multiset(
        ("both", 2, 5, "Ell"),
        ("notch", 1, 7, "Square"),
        *((name, 0, None, None) for name in list(points)[2:]),
    )


def test_open_house_strings_are_parsed_into_dates_and_labels(world):
    world.add(
        "open_houses",
        *[open_house("twice")] * 2,
        open_house(
            "mixed",
            fromdate="02/03/2024",
            todate="soon",
            fromtime="11:00",
            totime="02:00PM",
        ),
        open_house(
            "in dates",
            fromdate="2024-02-03T00:30:59",
            todate="2024-02-03 09:00:00.5",
            totime="00:00",
        ),
        open_house("unknown", fromdate="2024-02-30", fromtime="25:00"),
        open_house("elsewhere", store="warehouse"),
    )
    midnight = "2024-02-03 00:00"
    date_and_millis = (date(2024, 2, 3), 1_706_918_400_000)
    assert collect_rows(
        world.run(enrichment.open_house_time_labels).drop("provider")
    ) == multiset(
        *[("#twice", midnight, midnight, *date_and_millis, "1:00-4:00PM")] * 2,
        ("#mixed", midnight, None, *date_and_millis, "11:00AM-2:00PM"),
        (
            "#in dates",
            "2024-02-03 00:30",
            "2024-02-03 09:00",
            *date_and_millis,
            "12:30-9:00AM",
        ),
        ("#unknown", None, midnight, None, None, None),
    )


def test_versions_are_numbered_with_nulls_last_and_duplicates_counted(world):
    versions = [
        (None, NOON, 5),
        (NOON, None, None),
        (NOON, AS_OF, 7),
        (NOON, NOON, 10),
        (NOON, NOON, 10),
    ]
    world.add(
        "mirror_properties",
        *(
            mirror_row(
                "1",
                mls_update_date=modified_at,
                last_update_date=loaded_at,
                listing_price=price and Decimal(price),
            )
            for modified_at, loaded_at, price in versions
        ),
        mirror_row(""),
    )
    assert collect_rows(
        world.run(history.listing_version_history).drop(
            "provider", "listing_id", "listing_status"
        )
    ) == multiset(
        (1, NOON, NOON, 2, 10, None),
        (2, NOON, AS_OF, 1, 7, -3),
        (3, NOON, None, 1, None, None),
        (4, None, NOON, 1, 5, None),
    )
