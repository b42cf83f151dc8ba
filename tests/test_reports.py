"""Leaderboards, sentences and per-king records on a small made-up battle table."""

from tandem.operators.reports import (
    defended_sentences,
    king_battle_counts,
    leaderboard,
    preview,
    role_counts,
)

ROWS = [
    (1, 1, "Robb", "Joffrey"),
    (2, 2, "Joffrey", "Robb"),
    (3, 3, "Robb", "Robb"),
    (4, None, None, "Stannis"),
    (5, 5, "Stannis", None),
    (6, 6, "robb", "Joffrey"),
    (7, 7, "Robb ", ""),
    (8, 8, None, "Joffrey"),
]


def battles(spark):
    return spark.createDataFrame(ROWS, "battle_id long, battle_number int, attacker_king string, defender_king string")


def test_leaderboard_order_and_null_group(spark):
    got = [(r.attacker_king, r["count"]) for r in leaderboard(battles(spark), "attacker_king", 20).collect()]
    assert got == [(None, 2), ("Robb", 2), ("Joffrey", 1), ("Robb ", 1), ("Stannis", 1), ("robb", 1)]


def test_leaderboard_limit(spark):
    got = leaderboard(battles(spark), "defender_king", 2).collect()
    assert [(r.defender_king, r["count"]) for r in got] == [("Joffrey", 3), ("Robb", 2)]


def test_sentences_print_null(spark):
    got = {r.battle_id: r.sentence for r in defended_sentences(battles(spark)).collect()}
    assert got[1] == "Battle Number 1 was defended by Joffrey."
    assert got[4] == "Battle Number null was defended by Stannis."
    assert got[5] == "Battle Number 5 was defended by null."
    assert got[7] == "Battle Number 7 was defended by ."


def test_king_battle_counts(spark):
    got = {r.king: (r.attacks, r.defences) for r in king_battle_counts(battles(spark)).collect()}
    assert got == {
        "Robb": (2, 2),
        "Joffrey": (1, 3),
        "Stannis": (1, 1),
        None: (2, 1),
        "robb": (1, 0),
        "Robb ": (1, 0),
        "": (0, 1),
    }


def test_role_counts(spark):
    got = {(r.role, r.king): r["count"] for r in role_counts(battles(spark), {"attacker": "attacker_king", "defender": "defender_king"}).collect()}
    assert got[("attacker", None)] == 2 and got[("defender", "Joffrey")] == 3


def test_preview(spark):
    got = [r.battle_id for r in preview(battles(spark), ["battle_id"], 3).collect()]
    assert got == [1, 2, 3]
