"""Readers of landed files: detail documents, catalog answers, feed pages and the roster text."""

import datetime as dt
import json

from wreckyard.sources import (
    flatten_details,
    read_catalog,
    read_catalog_json,
    read_details_json,
    read_feed,
    read_feed_json,
    read_roster,
    read_roster_text,
)


def test_detail_documents_and_corrupt_lines(spark, tmp_path):
    # Made-up detail documents; the last two lines are deliberately broken.
    docs = [
        {"killmail_id": 11, "kill_hash": "aa", "killmail_time": "2025-01-02T20:15:00Z", "solar_system_id": 3,
         "victim": {"character_id": 5, "corporation_id": 7, "ship_type_id": 9},
         "attackers": [{"character_id": 6, "corporation_id": 8, "final_blow": True, "damage_done": 12.5}]},
        {"killmail_id": 12, "kill_hash": "bb", "killmail_time": "2025-1-02T20:15:00Z", "solar_system_id": 3,
         "victim": None, "attackers": []},
    ]
    lines = [json.dumps(d) for d in docs] + ['{"killmail_id": 13, "kill_hash": "cc", ', '{"killmail_id": "x"}']
    (tmp_path / "details").mkdir()
    (tmp_path / "details" / "part-1.json").write_text("\n".join(lines) + "\n")
    good, bad = read_details_json(spark, str(tmp_path / "details"))
    rows = {r.killmail_id: r for r in flatten_details(good).collect()}
    assert set(rows) == {11, 12}
    assert rows[11].reason is None and rows[11].kill_datetime == dt.datetime(2025, 1, 2, 20, 15)
    assert rows[11].attacker_count == 1
    assert rows[12].reason == "bad_time"
    assert good.where("landed_at IS NULL").count() == 0
    assert bad.count() == 2


def test_catalog_answers_latest_wins(spark, tmp_path):
    answers = [
        {"kind": "system", "id": 1, "name": "Old", "fetched_at": "2025-01-01T00:00:00"},
        {"kind": "system", "id": 1, "name": "New", "fetched_at": "2025-02-01T00:00:00"},
        {"kind": "type", "id": 9, "name": "Veyra", "group_id": 4, "fetched_at": "2025-01-01T00:00:00"},
    ]
    (tmp_path / "catalog.json").write_text("\n".join(json.dumps(a) for a in answers) + "\n")
    current = {(r.kind, r.id): (r.name, r.group_id) for r in read_catalog(read_catalog_json(spark, str(tmp_path / "catalog.json"))).collect()}
    assert current == {("system", 1): ("New", None), ("type", 9): ("Veyra", 4)}


def test_feed_page_files(spark, tmp_path):
    page = tmp_path / "feed" / "run_id=4" / "corporation_id=7" / "page=1"
    page.mkdir(parents=True)
    (page / "body.json").write_text(json.dumps([{"killmail_id": 1, "zkb": {"hash": "a", "totalValue": 5}}, "x"]))
    elements = read_feed(read_feed_json(spark, str(tmp_path / "feed"))).collect()
    assert sorted((r.run_id, r.corporation_id, r.page, r.pos, r.killmail_id) for r in elements) == [
        (4, 7, 1, 1, 1), (4, 7, 1, 2, None)
    ]


def test_roster_text_file(spark, tmp_path):
    # Made-up roster: a blank line, a lone id, padding, and a name listed twice.
    text = "p1,Alpha,Beta\n\np2\n p2 ,\tGamma , beta\n"
    (tmp_path / "roster.txt").write_text(text)
    roster = {r.alias_key: (r.player_id, r.player_name) for r in read_roster(read_roster_text(spark, str(tmp_path / "roster.txt"))).collect()}
    assert roster == {"alpha": ("p1", "Alpha"), "beta": ("p2", "Gamma"), "gamma": ("p2", "Gamma")}
