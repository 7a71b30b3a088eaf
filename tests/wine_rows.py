"""Small hand-built wide wine tables with the awkward cases the jobs must handle.

All names and numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

PRODUCTION_SCHEMA = ("nv long, cru string, degre double, mill int, qte long, np long, nom string, "
                     "prenom string, region string")
PURCHASES_SCHEMA = ("nv long, cru string, degre double, mill int, dates date, lieu string, qte long, "
                    "nb long, nom string, prenom string, type string, region string")


def production_rows() -> list[tuple]:
    rows = [
        # wine 1 (vintage 1976) by three producers; one repeated row
        (1, "Clos Ami", 11.0, 1976, 100, 10, "Abel", "Ana", "Nord"),
        (1, "Clos Ami", 11.0, 1976, 100, 10, "Abel", "Ana", "Nord"),
        (1, "Clos Ami", 11.0, 1976, 50, 11, "Brun", None, "Sud"),
        (1, "Clos Ami", 11.0, 1976, None, 12, "Cyr", "Cid", None),
        # wine 2: a case variant of its cru and a re-measured degre
        (2, "Val Bel", 12.5, 1976, 10, 10, "Abel", "Ana", "Nord"),
        (2, "val bel", 12.5, 1976, 20, 13, "Dion", "Dan", "Nord"),
        (2, "Val Bel", 12.7, 1976, 30, 14, "Eude", "Eva", "Est"),
        (3, "Clos Ami", 10.5, 1976, 5, 14, "Eude", "Eva", "Est"),
        (4, " Clos Ami", None, None, 7, 11, "Brun", None, "Sud"),
        (5, None, 9.0, 1980, 8, 15, "Faye", "Fil", "Ouest"),
        # wine 6 with five producers, one of them changing region
        *[(6, "Mont Roux", 13.0, 1980, 10 + p, p, f"P{p}", "X", "Nord") for p in (20, 21, 22, 23)],
        (6, "Mont Roux", 13.0, 1980, 1, 24, "P24", "X", "Nord"),
        (6, "Mont Roux", 13.0, 1980, 1, 24, "P24", "X", "Ouest"),
        # a producer with no wine, a wine with no producer, a fully NULL row
        (None, None, None, None, None, 30, "Gill", "Gus", "Nord"),
        (None, None, None, None, None, 30, "Gill", "Gus", "Nord"),
        (7, "Bas Pré", 11.0, 1979, 3, None, None, None, None),
        (None, None, None, None, None, None, None, None, None),
    ]
    return rows


def purchase_rows(seed: int = 3) -> list[tuple]:
    rnd = random.Random(seed)
    wines = {1: ("Clos Ami", 11.0, 1976), 2: ("Val Bel", 12.5, 1976), 3: ("Clos Ami", 10.5, 1976),
             5: (None, 9.0, 1980), 6: ("Mont Roux", 13.0, 1980), 8: ("Haut Lys", 12.0, 1980),
             9: ("Pic Or", 11.5, None), 10: ("Roc Vert", 10.0, 1981)}
    buyers = {42: ("Gros", "Lot", "gros"), 2: ("Petit", "Ami", "petit"), 3: ("Moyen", "Bea", "moyen"),
              4: ("Seul", "Cat", "petit"), 5: ("Nul", None, None), 6: ("Vide", "Dan", "Gros")}
    rows = []
    day0 = dt.date(2016, 1, 1)

    def line(nb, nv, day, qte, lieu="Paris", region="Ile"):
        cru, degre, mill = wines[nv]
        nom, prenom, typ = buyers[nb]
        rows.append((nv, cru, degre, mill, day0 + dt.timedelta(days=day), lieu, qte, nb, nom, prenom,
                     typ, region))

    # buyer 42 holds most lines: many repeats of the same wine in a row, both vintages
    for i in range(60):
        line(42, rnd.choice([6, 6, 8, 10, 1]), i * 7, rnd.choice([1, 6, 12, None]),
             lieu=rnd.choice(["Paris", "paris ", "Lyon"]), region=rnd.choice(["Ile", "Rho"]))
    # buyer 2 bought all of vintage 1976, buyer 3 two of three
    for nv in (1, 2, 3):
        line(2, nv, 10 + nv, 2)
    line(3, 1, 5, 1)
    line(3, 2, 6, 1)
    line(3, 10, 7, 4)
    # buyer 4 buys only vintage 1980 and a wine of unknown vintage
    line(4, 8, 40, 3)
    line(4, 8, 41, 3)
    line(4, 9, 42, 1)
    # buyer 5 has NULL names and type; buyer 6 a case variant of a type
    line(5, 6, 100, 0)
    line(6, 5, 101, 2)
    rows.append(rows[-1])  # an exact repeat
    # same wine sold in two regions
    line(2, 6, 200, 5, region="Rho")
    # odd rows: no buyer, no wine, no date, a date around 1900, a negative quantity
    rows.append((8, "Haut Lys", 12.0, 1980, dt.date(2017, 3, 3), "Lyon", 4, None, None, None, None, "Rho"))
    rows.append((None, None, None, None, dt.date(2017, 3, 4), "Lyon", 4, 3, "Moyen", "Bea", "moyen", "Rho"))
    rows.append((6, "Mont Roux", 13.0, 1980, None, "Lyon", 4, 3, "Moyen", "Bea", "moyen", "Rho"))
    rows.append((6, "Mont Roux", 13.0, 1980, dt.date(1900, 1, 2), "Lyon", 4, 3, "Moyen", "Bea", "moyen", None))
    rows.append((10, "Roc Vert", 10.0, 1981, dt.date(2018, 5, 5), "Lyon", -2, 6, "Vide", "Dan", "gros", "Ile"))
    # a buyer who never bought a wine (only buyer columns)
    rows.append((None, None, None, None, None, None, None, 7, "Sans", "Vin", "petit", None))
    return rows


def write_wine_tables(spark, folder: str) -> str:
    spark.createDataFrame(production_rows(), PRODUCTION_SCHEMA).write.parquet(f"{folder}/wine_production.parquet")
    spark.createDataFrame(purchase_rows(), PURCHASES_SCHEMA).write.parquet(f"{folder}/wine_purchases.parquet")
    spark.createDataFrame(event_rows(), EVENTS_SCHEMA).write.parquet(f"{folder}/events.parquet")
    return folder


EVENTS_SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"


def event_rows() -> list[tuple]:
    t = dt.datetime(2024, 5, 1, 12, 0, 0)
    rows = [
        (1, t, 1, "click", 1.0, "a"),
        (2, t, 1, "view", None, None),
        (2, t, 1, "view", None, None),          # an exact repeat
        (3, None, 1, "click", 2.0, "b"),        # no time: last in the feed
        (4, t - dt.timedelta(seconds=1), 1, "view", 0.5, "c"),
        (5, t, 1, "purchase", 9.0, "d"),        # another type: ignored
        (6, t, None, "click", 1.0, None),       # no user: left out
        (7, t, 2, "Click", 1.0, None),          # not exactly 'click'
        (8, t, 2, "click", None, None),
    ]
    # a very active user whose rows outnumber all others
    rows += [(100 + i, t + dt.timedelta(minutes=i % 7), 3, "click" if i % 3 else "view", float(i), None)
             for i in range(40)]
    return rows
